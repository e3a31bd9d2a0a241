"""Sequence packing planned from a length histogram, so the planning cost is independent of corpus size."""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np

from courtside.llm import nnls


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``contents`` as ``(chunk length, chunk count)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def enumerate_exact_patterns(size: int, available: np.ndarray) -> np.ndarray:
    """Return all combinations of one to three ``available`` lengths that sum to ``size``, as zero-padded rows."""
    first, second = np.indices((size + 1, size + 1)).reshape(2, -1)
    patterns = np.column_stack([first, second, size - first - second])
    patterns = patterns[
        (first >= second) & (second >= patterns[:, 2]) & (patterns[:, 2] >= 0)
    ]
    return patterns[(available[patterns] | (patterns == 0)).all(axis=1)]


def fit_patterns(demand: np.ndarray) -> list[tuple[list[int], int]]:
    """Fit patterns to ``demand``, the chunk count per length, and return them with their rounded repeat counts."""
    size = len(demand) - 1
    patterns = enumerate_exact_patterns(size, demand > 0)
    # Weight residuals by length, since long leftover chunks are harder to pack than short ones.
    repeats = nnls.solve(
        patterns, demand.astype(float), weights=np.arange(size + 1) / size
    )
    order = np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]
    return [
        ([length for length in patterns[idx].tolist() if length], round(repeats[idx]))
        for idx in order
    ]


def _allocate_pattern(
    length_counts: list[int], pattern: list[int], repeats: int, bucket_width: int
) -> list[Layout]:
    """Consume ``length_counts`` to fill up to ``repeats`` sequences of a pattern given in units of ``bucket_width``."""
    layouts = []
    while repeats:
        allocated = Counter()
        for bucket in pattern:
            lengths = range(bucket * bucket_width, (bucket - 1) * bucket_width, -1)
            length = next(
                (
                    length
                    for length in lengths
                    if length_counts[length] > allocated[length]
                ),
                None,
            )
            if length is None:
                return layouts
            allocated[length] += 1
        num_sequences = min(
            repeats,
            *(length_counts[length] // copies for length, copies in allocated.items())
        )
        for length, copies in allocated.items():
            length_counts[length] -= num_sequences * copies
        layouts.append(Layout(tuple(allocated.items()), num_sequences))
        repeats -= num_sequences
    return layouts


def pack_residuals(length_counts: list[int], layouts: list[Layout]) -> list[Layout]:
    """Pack the chunks left in ``length_counts`` into ``layouts`` or new sequences using best-fit decreasing."""
    capacity = len(length_counts) - 1
    by_free_space = [[] for _ in length_counts]
    for layout in [*layouts, Layout((), sum(length_counts))]:
        by_free_space[
            capacity - sum(length * copies for length, copies in layout.contents)
        ].append(layout)
    for length in range(capacity, 0, -1):
        remaining = length_counts[length]
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            contents, repeats = by_free_space[free_space].pop()
            copies = min(free_space // length, remaining)
            num_filled = min(repeats, remaining // copies)
            by_free_space[free_space - copies * length].append(
                Layout((*contents, (length, copies)), num_filled)
            )
            if num_filled < repeats:
                by_free_space[free_space].append(Layout(contents, repeats - num_filled))
            remaining -= num_filled * copies
    return [layout for group in by_free_space[:capacity] for layout in group]


def plan_packing(
    histogram: dict[int, int], capacity: int, max_buckets: int = 512
) -> list[Layout]:
    """Plan sequences of at most ``capacity`` tokens, with exactly one slot per chunk in the length ``histogram``.

    For fitting, lengths are rounded up into at most ``max_buckets`` buckets, since the pattern count is quadratic
    in the bucket count. Layouts use the exact lengths, and any space this frees is available for residual chunks.
    """
    bucket_width = math.ceil(capacity / max_buckets)
    num_buckets = capacity // bucket_width
    length_counts = [histogram.get(length, 0) for length in range(capacity + 1)]
    demand = np.bincount(-(-np.arange(capacity + 1) // bucket_width), length_counts)[
        : num_buckets + 1
    ]
    layouts = [
        layout
        for pattern, repeats in fit_patterns(demand)
        for layout in _allocate_pattern(length_counts, pattern, repeats, bucket_width)
    ]
    return pack_residuals(length_counts, layouts)
