"""Extract the main text of web pages using line-block text density.

With the markup stripped, the article is the region of high text density. Line lengths are summed
over a sliding window, and each run of nonzero sums that reaches a threshold is extracted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tidewharf.llm.markup import HEADING_TAGS, Line, extract_page_lines
from tidewharf.llm.slabs import sanitize_utf8, with_chunk_results


@dataclass(frozen=True)
class LineBlockSettings:
    """Settings for line-block text extraction.

    Line lengths are summed over `window` lines. The density threshold is `surge_share` of the
    page's maximum sum, capped at `surge_length` characters. A line counts as blank if its link
    density exceeds `max_link_share`.

    Lines in an article or main element are weighted by `content_weight`. The threshold is computed
    from unweighted lengths, so weighting never causes other lines to be dropped.
    """

    window: int = 3
    surge_share: float = 0.4
    surge_length: int = 600
    max_link_share: float = 0.6
    content_weight: int = 3


def extract_main_text(
    pages: DataFrame, blocks: LineBlockSettings = LineBlockSettings()
) -> DataFrame:
    """Replace `html` with its main `text`, which is empty if the page is null or has no main text."""
    return with_chunk_results(
        pages,
        sanitize_utf8("html"),
        "text string",
        partial(_extract_main_texts, blocks),
        replacing=["html"],
    )


def main_text(page: str, blocks: LineBlockSettings = LineBlockSettings()) -> str:
    """Return a page's main text, one block per line, with entities decoded and whitespace collapsed."""
    lines = list(extract_page_lines(page, blocks.window))
    lengths = [
        len(line.text) if line.link_share <= blocks.max_link_share else 0
        for line in lines
    ]
    max_window_sum = max(_window_sums(lengths, blocks.window), default=0)
    threshold = min(blocks.surge_share * max_window_sum, blocks.surge_length)
    weighted_lengths = [
        length * blocks.content_weight if line.in_content else length
        for line, length in zip(lines, lengths)
    ]
    selected_lines, prev_end = [], 0
    for start, end in _find_dense_ranges(
        lengths, _window_sums(weighted_lengths, blocks.window), threshold
    ):
        if lines[start].tag != "h1":
            start -= _count_lead_lines(lines[prev_end:start])
        if lines[start].tag != "h1":
            selected_lines += _headings_above(lines[prev_end:start])
        selected_lines += (
            line
            for line, length in zip(lines[start:end], lengths[start:end])
            if length or line.tag == "p" or line.tag in HEADING_TAGS
        )
        prev_end = end
    return "\n".join(line.text for line in selected_lines)


def _window_sums(lengths: list[int], window: int) -> list[int]:
    """Return the total length of the `window` lines starting at each position."""
    prefix_sums = [0, *accumulate([*lengths, *[0] * window])]
    return [
        prefix_sums[start + window] - prefix_sums[start]
        for start in range(len(lengths))
    ]


def _find_dense_ranges(
    lengths: list[int], window_sums: list[int], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield [start, end) for each run of nonzero sums that reaches `threshold`, skipping leading blanks."""
    for has_text, indices in groupby(
        range(len(window_sums)), lambda i: window_sums[i] > 0
    ):
        run = list(indices)
        if has_text and any(window_sums[i] >= threshold for i in run):
            yield next(i for i in run if lengths[i]), run[-1] + 1


def _count_lead_lines(lines: list[Line]) -> int:
    """Count the trailing lines that form an article's headline and the byline or teaser under it."""
    for count, line in enumerate(reversed(lines), 1):
        if line.text and not line.in_content:
            break
        if line.tag == "h1":
            return count
    return 0


def _headings_above(lines: list[Line]) -> list[Line]:
    """Return the headings just before a dense range, which are too short to reach the threshold alone."""
    headings = []
    for line in reversed(lines):
        if line.tag in HEADING_TAGS and (line.in_content or not line.link_share):
            headings.append(line)
        if line.text and (line.tag == "h1" or line.tag not in HEADING_TAGS):
            break
    return headings[::-1]


def _extract_main_texts(blocks: LineBlockSettings, pages: pa.Array) -> list[pa.Array]:
    return [
        pa.array([main_text(page, blocks) for page in pages.to_pylist()], pa.string())
    ]
