"""Parse HTML, including malformed markup, into text lines and layout region boundaries."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Elements that end a line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that define a layout region when they contain other blocks.
REGION_TAGS = frozenset("article center div main section td".split())
# Elements without an end tag.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Boilerplate elements, and the keywords that identify boilerplate in class, id and role attributes.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav noscript object select "
    "svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar sidenav signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

# If a page has no <main> element, fall back to the smallest region that contains a headline and at
# least this fraction of the text.
MAIN_CONTENT_RATIO = 1 / 3

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*+>|\Z)"
    rf"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[!?/][^>]*+>?|<\Z",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Class names such as "has-sidebar" describe an element's context or topic, not the element itself.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    """The text of one block; ``after_gap`` marks a region boundary since the previous line."""

    text: str
    link_chars: int
    in_article: bool
    in_main: bool
    is_headline: bool
    after_gap: bool = False


@dataclass(slots=True)
class _Element:
    name: str
    furniture: str | None
    first_line: int
    holds_blocks: bool = False


def strip_markup(page: str) -> list[Line]:
    """Extract the non-boilerplate text lines from ``page`` in linear time."""
    reader, position = _LineReader(), 0
    for match in _MARKUP.finditer(page):
        reader.add_text(page[position : match.start()])
        position = match.end()
        if match["end"]:
            reader.close(match["name"].lower())
        elif match["name"]:
            reader.open(match["name"].lower(), match["attributes"])
    reader.add_text(page[position:])
    return reader.finish()


class _LineReader:
    """Track open elements and accumulate the text between block tags into lines."""

    def __init__(self):
        self._lines: list[Line] = []
        self._regions: list[range] = []
        self._stack = [_Element("", None, 0)]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].furniture:
            self._parts.append(html.unescape(_OVERLONG_REFERENCE.sub("�", text)))
            if self._open["a"]:
                self._link_chars += len(self._parts[-1].strip())

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._end_line()
        if name in VOID or (
            attributes.endswith("/") and name not in BLOCK_TAGS and name != "a"
        ):
            return
        if name in BLOCK_TAGS and self._open["p"]:
            self.close("p")
        if name == "a" or (name in ("li", "td", "dd") and self._stack[-1].name == name):
            self.close(name)
        parent = self._stack[-1]
        parent.holds_blocks |= name in BLOCK_TAGS
        inherited_kind = (
            None if self._resumes_content(name, parent.furniture) else parent.furniture
        )
        boilerplate_kind = inherited_kind or _classify_boilerplate(name, attributes)
        self._stack.append(_Element(name, boilerplate_kind, len(self._lines)))
        self._open[name] += 1

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self._end_line()
        if self._open[name]:
            while self._leave() != name:
                pass

    def finish(self) -> list[Line]:
        self._end_line()
        while len(self._stack) > 1:
            self._leave()
        boundaries = {
            boundary
            for region in self._regions
            for boundary in (region.start, region.stop)
        }
        main_region = self._unmarked_main()
        return [
            line._replace(
                after_gap=index in boundaries,
                in_main=line.in_main or index in main_region,
            )
            for index, line in enumerate(self._lines)
        ]

    def _unmarked_main(self) -> range:
        if any(line.in_main for line in self._lines):
            return range(0)
        cum_chars = [
            0,
            *accumulate(
                max(len(line.text) - line.link_chars, 0) for line in self._lines
            ),
        ]
        cum_headlines = [0, *accumulate(line.is_headline for line in self._lines)]
        candidates = [
            region
            for region in self._regions
            if cum_headlines[region.stop] > cum_headlines[region.start]
            and cum_chars[region.stop] - cum_chars[region.start]
            >= MAIN_CONTENT_RATIO * cum_chars[-1]
        ]
        return min(candidates, key=len, default=range(0))

    def _resumes_content(self, name: str, boilerplate_kind: str | None) -> bool:
        """Check for content nested in boilerplate: main, a wrapped article or an article's headline."""
        is_headline = (
            name == "h1" and boilerplate_kind == "header" and self._open["article"] > 0
        )
        is_wrapped_article = name == "article" and boilerplate_kind in (
            "form",
            "sidebar",
        )
        return name == "main" or is_wrapped_article or is_headline

    def _leave(self) -> str:
        element = self._stack.pop()
        self._open[element.name] -= 1
        line_range = range(element.first_line, len(self._lines))
        is_paragraph = not element.holds_blocks and len(line_range) <= 2
        if (
            line_range
            and element.name in REGION_TAGS
            and not is_paragraph
            and not self._open["article"]
        ):
            self._regions.append(line_range)
        return element.name

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            ancestor_flags = (
                self._open[name] > 0 for name in ("article", "main", "h1")
            )
            self._lines.append(Line(text, self._link_chars, *ancestor_flags))
        self._parts, self._link_chars = [], 0


def _classify_boilerplate(name: str, attributes: str) -> str | None:
    """Return the element's boilerplate kind, or None if it is not boilerplate."""
    if name in BOILERPLATE_TAGS:
        return name
    if name in ("html", "body", "main"):
        return None
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key == "hidden" or (key == "style" and _INVISIBLE.search(value.lower())):
            return "hidden"
        if key in ("class", "id", "role"):
            for word in re.findall(
                r"[A-Z]?[a-z]+|[A-Z]+", _DESCRIPTIVE_NAME.sub("", value)
            ):
                if word.lower() in BOILERPLATE_KEYWORDS:
                    return word.lower()
    return None
