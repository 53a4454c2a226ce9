"""Main content detection based on the text density of a page's lines.

The article is the region of high text density: the sum of line lengths over a sliding window rises sharply at
its start and drops to zero where only markup follows (Chen, "General web page text extraction based on the
line-block distribution function", 2010).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.batches import with_computed_columns
from tillflow.llm.extraction.lines import Line, extract_page_lines

_CONTENT_REGION_WEIGHT = 2


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    window: int = 3,
    surge: int = 120,
    min_share: float = 0.2,
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, one per line. Requires no shuffle.

    Character references are decoded and whitespace within a block is collapsed to one space. Tags are stripped,
    along with scripts, styles, hidden elements and anything marked up as a menu, header, footer, sidebar, notice,
    ad, form or comment. Window sums are computed over all remaining lines of the page.

    Lines are split into segments wherever the window sum is zero, and the largest segment is the article, however
    short. A segment with a headline needs only ``min_share`` of that size, and any other is weighted double if it
    is inside an article or main element. Another segment is included if it has the same layout, reaches ``surge``
    characters within ``window`` lines, and either has ``min_share`` of the article's size or shares its article or
    main element. If the result has no headline, the closest preceding one with the same layout is prepended.

    Null pages and pages without main text produce an empty string. Malformed HTML is parsed on a best-effort basis.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [
            [
                main_text(page or "", window, surge, min_share)
                for page in batch.to_pylist()
            ]
        ]

    return with_computed_columns(pages, html_col, extract_batch, "text string")


@dataclass(frozen=True)
class TextSegment:
    """The non-empty ``lines`` between two empty windows, and their ``peak`` window sum."""

    lines: list[Line]
    peak: int

    @property
    def size(self) -> int:
        """The number of characters."""
        return sum(len(line.text) for line in self.lines)

    @property
    def layout(self) -> tuple:
        """The layout of the longest line."""
        return max(self.lines, key=lambda line: len(line.text)).layout

    @property
    def mark(self) -> object:
        """The article or main element enclosing the longest line, if any."""
        return max(self.lines, key=lambda line: len(line.text)).mark

    @property
    def has_headline(self) -> bool:
        """Whether the segment contains an ``h1`` line followed by more text."""
        return any(line.block == "h1" for line in self.lines[:-1])


def split_into_segments(lines: Sequence[Line], window: int) -> list[TextSegment]:
    """Split the lines into segments wherever ``window`` consecutive lines are blank."""
    lengths = [len(line.text) for line in lines]
    window_sums = [sum(lengths[start : start + window]) for start in range(len(lines))]
    boundaries = [
        -1,
        *[i for i, total in enumerate(window_sums) if total == 0],
        len(window_sums),
    ]
    spans = [
        slice(boundary + 1, end)
        for boundary, end in itertools.pairwise(boundaries)
        if end > boundary + 1
    ]
    return [
        TextSegment([line for line in lines[span] if line.text], max(window_sums[span]))
        for span in spans
    ]


def main_text(page: str, window: int, surge: int, min_share: float) -> str:
    """Extract the main text of a single page."""

    def score_segment(segment: TextSegment) -> float:
        weight = _CONTENT_REGION_WEIGHT if segment.mark else 1
        return segment.size * (
            1 if segment.has_headline else min(weight * min_share, 1)
        )

    segments = split_into_segments(extract_page_lines(page), window)
    if not segments:
        return ""
    best_segment = max(segments, key=score_segment)
    layout = best_segment.layout
    content_root = best_segment.mark
    min_size = min_share * best_segment.size
    candidates = [segment for segment in segments if segment.layout == layout]
    selected_indices = [
        i
        for i, segment in enumerate(candidates)
        if segment is best_segment
        or (
            segment.peak >= surge
            and (
                segment.size >= min_size
                or (content_root and segment.mark is content_root)
            )
        )
    ]
    headline_indices = [
        i
        for i, segment in enumerate(candidates)
        if any(line.block == "h1" for line in segment.lines)
    ]
    if set(headline_indices).isdisjoint(selected_indices):
        selected_indices = [i for i in headline_indices if i < selected_indices[0]][
            -1:
        ] + selected_indices
    return "\n".join(
        line.text for i in selected_indices for line in candidates[i].lines
    )
