"""Extract the main text of web pages using the line-block text density distribution."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtside.llm.markup import strip_markup
from courtside.llm.tables import derive_column, clean_text


def find_main_content_span(
    weights: Sequence[int],
    window: int,
    surge_share: float,
    boosts: Sequence[int] | int = 1,
) -> slice:
    """Return the slice of lines containing the main content, given each line's weighted text length.

    Density is the sum of weights over a sliding ``window`` of lines. The span starts at the base of the first peak
    that reaches ``surge_share`` of the page's maximum density, with each line multiplied by its boost. The threshold
    for continuing is lower than for starting: the span ends where density returns to zero after the last peak that
    reaches either the start threshold, or half of ``surge_share`` with no ``boosts`` applied.
    """
    if not any(weights):
        return slice(0, 0)
    # density[i] covers the window ending at line i.
    kernel = np.ones(window, dtype=np.int64)
    density = np.convolve(weights, kernel)
    boosted = np.convolve(np.multiply(weights, boosts), kernel)
    dense_idx = np.flatnonzero(boosted >= surge_share * boosted.max())
    zero_idx = np.flatnonzero(density == 0)
    last_dense = max(
        dense_idx[-1], np.flatnonzero(density >= surge_share / 2 * density.max())[-1]
    )
    start = zero_idx[zero_idx < dense_idx[0]].max(initial=-1) + 1
    end = zero_idx[zero_idx > last_dense].min(initial=len(weights))
    return slice(int(start), int(end))


def main_text(html: str, window: int = 3, surge_share: float = 0.5) -> str:
    """Return the text blocks in a page's main content span, joined by single spaces."""
    lines = strip_markup(html, gap_lines=window)
    span = find_main_content_span(
        [line.weight for line in lines],
        window,
        surge_share,
        [line.emphasis for line in lines],
    )
    return " ".join(line.text for line in lines[span] if line.text)


def extract_main_text(
    pages: DataFrame, html: str = "html", *, window: int = 3, surge_share: float = 0.5
) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with ``text``, the main content with boilerplate removed.

    Character references are decoded and whitespace is collapsed. The threshold is relative to each page's peak
    density, so short articles are kept, and long pages are never truncated. Null, empty and boilerplate-only HTML
    produce empty text. Each input row, including duplicates, produces one output row. Other columns pass through,
    except that an existing ``text`` column is overwritten. No shuffle is required.
    """
    extract = partial(main_text, window=window, surge_share=surge_share)
    return derive_column(
        pages,
        clean_text(html),
        pa.field("text", pa.string()),
        lambda: extract,
        drop=[html],
    )
