"""Non-negative least squares (NNLS) for a sparse matrix with few nonzero entries per column."""

import numpy as np

_TOLERANCE = 1e-9
_STEPS_PER_ROW = 10


def _add_gram_column(
    gram_inv: np.ndarray, dot_products: np.ndarray, squared_norm: float
) -> np.ndarray | None:
    """Return the inverse Gram matrix extended by one column, or None if that column is linearly dependent."""
    projection = gram_inv @ dot_products
    schur_complement = squared_norm - dot_products @ projection
    if schur_complement <= _TOLERANCE * squared_norm:
        return None
    update_vector = np.append(projection, -1.0)
    extended = np.outer(update_vector, update_vector / schur_complement)
    extended[:-1, :-1] += gram_inv
    return extended


def _remove_gram_column(gram_inv: np.ndarray, index: int) -> np.ndarray:
    reduced = gram_inv - np.outer(
        gram_inv[index], gram_inv[index] / gram_inv[index, index]
    )
    return np.delete(np.delete(reduced, index, axis=0), index, axis=1)


def solve(columns: np.ndarray, target: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Find ``x >= 0`` minimizing ``sum(weights * (A @ x - target) ** 2)`` with the Lawson-Hanson active-set method.

    Row ``j`` of ``columns`` lists row indices of ``A``, each of which adds 1 to that entry of column ``j``. The
    solution has no more nonzero coefficients than ``A`` has rows, so rounding it introduces little error. The
    inverse Gram matrix of the support (the selected columns) is updated incrementally.
    """

    def matvec(indices: np.ndarray, coefs: np.ndarray) -> np.ndarray:
        return np.bincount(
            columns[indices].ravel(), np.repeat(coefs, columns.shape[1]), len(target)
        )

    support, coefs, gram_inv = np.zeros(0, int), np.zeros(0), np.zeros((0, 0))
    row_indices = np.ascontiguousarray(columns.T)
    gradient_tol = _TOLERANCE * (weights * target).max()
    for _ in range(_STEPS_PER_ROW * len(target) if len(columns) else 0):
        gradient = (weights * (target - matvec(support, coefs)))[row_indices].sum(
            axis=0
        )
        entering = gradient.argmax(keepdims=True)
        column = weights * matvec(entering, np.ones(1))
        gram_inv = _add_gram_column(
            gram_inv,
            column[columns[support]].sum(axis=1),
            column[columns[entering]].sum(),
        )
        if gradient[entering] <= gradient_tol or gram_inv is None:
            break
        support, coefs = np.append(support, entering), np.append(coefs, 0.0)

        while True:
            step = gram_inv @ (weights * (target - matvec(support, coefs)))[
                columns[support]
            ].sum(axis=1)
            infeasible = np.flatnonzero(coefs + step < 0)
            if not len(infeasible):
                coefs = coefs + step
                break
            step_limits = coefs[infeasible] / -step[infeasible]
            leaving = infeasible[step_limits.argmin()]
            coefs = np.delete(np.maximum(coefs + step_limits.min() * step, 0), leaving)
            support = np.delete(support, leaving)
            gram_inv = _remove_gram_column(gram_inv, leaving)

    solution = np.zeros(len(columns))
    solution[support] = coefs
    return solution
