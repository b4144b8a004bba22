"""Extract the main content of a web page using line-block text density."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from loadbay.llm.markup import Line, strip_markup
from loadbay.llm.texts import map_texts, to_valid_utf8


@dataclass(frozen=True)
class LineBlockConfig:
    """Parameters of the line-block distribution algorithm.

    A block is ``window`` consecutive lines. A run of non-empty blocks is a content region if any
    of its blocks has at least ``surge_share`` of the length of the page's longest block. Link text
    is weighted by ``link_weight``, and lines outside an article are dropped if their link density
    exceeds ``max_link_share``. Articles with no headline and less than ``min_article_share`` of
    the page's text are treated as teasers.
    """

    window: int = 3
    surge_share: float = 0.4
    link_weight: float = 0.1
    max_link_share: float = 0.7
    min_article_share: float = 0.2


def extract_main_text(
    pages_df: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, without a shuffle.

    The text has one line per HTML block, with character references decoded and whitespace
    collapsed. It is empty if the page is null, empty or all boilerplate. Long and truncated pages
    are processed in full. Regions of equal density are both kept. Duplicate rows and null ids or
    URLs pass through, other columns are ignored, and empty input produces empty output.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, config) for html in batch.to_pylist()]]

    html_df = pages_df.select("page_id", "url", to_valid_utf8("html").alias("html"))
    return map_texts(html_df, extract_batch, "text string")


def extract_page_text(html: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Return the text from the start of the first content region to the end of the last.

    A standalone headline immediately before the first content region is included.
    """
    lines = _build_line_layout(strip_markup(html), config)
    line_lengths = [_weighted_length(line, config) for line in lines]
    block_lengths = [
        sum(line_lengths[i : i + config.window]) for i in range(len(line_lengths))
    ]
    threshold = config.surge_share * max(block_lengths, default=0)
    runs = groupby(range(len(block_lengths)), key=lambda i: block_lengths[i] > 0)
    regions = [list(run) for has_text, run in runs if has_text]
    content_regions = [
        region
        for region in regions
        if any(block_lengths[i] >= threshold for i in region)
    ]
    if not content_regions:
        return ""
    start = content_regions[0][0]
    end = content_regions[-1][-1] + 1
    preceding_lines = [line for line in lines[:start] if line]
    headline = [line for line in preceding_lines[-1:] if line.is_headline]
    return "\n".join(line.text for line in [*headline, *lines[start:end]] if line)


def _build_line_layout(
    lines: Sequence[Line], config: LineBlockConfig
) -> list[Line | None]:
    """Replace boilerplate lines with None and insert ``window`` None entries between regions.

    If the page has an article or main element, lines outside it also count as boilerplate.
    """
    has_article = _has_article_markup(lines, config)
    has_main = any(line.in_main for line in lines)
    layout = []
    for line in lines:
        if line.after_gap:
            layout += [None] * config.window
        is_menu = line.link_chars > config.max_link_share * len(line.text)
        is_outside_content = has_article or (has_main and not line.in_main)
        layout.append(
            line if line.in_article or not (is_menu or is_outside_content) else None
        )
    return layout


def _weighted_length(line: Line | None, config: LineBlockConfig) -> float:
    if line is None:
        return 0
    return len(line.text) - (1 - config.link_weight) * min(
        line.link_chars, len(line.text)
    )


def _has_article_markup(lines: Sequence[Line], config: LineBlockConfig) -> bool:
    article_lines = [line for line in lines if line.in_article]
    min_article_chars = config.min_article_share * sum(len(line.text) for line in lines)
    has_headline = any(line.is_headline for line in article_lines)
    return (
        has_headline
        or sum(len(line.text) for line in article_lines) > min_article_chars
    )
