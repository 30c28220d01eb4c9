"""Main-content extraction for web pages, based on line-level text density.

Stripping the markup turns a page into a list of lines. The sliding-window sum of their lengths
rises sharply where the article begins and drops to zero where it ends; the text between is kept.

Pages are often served without line breaks, so lines are derived from the markup rather than the
source file: each block is a line, a menu entry is a blank line, and a container boundary is a gap
of blank lines. Elements that the markup identifies as boilerplate are removed along with scripts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, dropwhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from driftmill.llm.markup import Element, Line, strip_markup
from driftmill.llm.texts import with_text_results

_CONTAINER_TAGS = frozenset("body center div form section td".split())
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Passage score multiplier, applied once for article markup and once for having the headline.
_ARTICLE_SIGNAL_WEIGHT = 4


class _Passage(NamedTuple):
    """The lines between two zero-density windows, with their container and peak window sum."""

    lines: list[Line]
    box: Element
    peak: int

    def from_headline(self) -> list[Line]:
        return list(dropwhile(lambda line: line.block.tag != "h1", self.lines))


def _find_containers(elements: list[Element]) -> dict[Element, Element]:
    """Map each non-boilerplate block to its enclosing layout container or article."""
    root = elements[0]
    containers = {root: root}
    for element in elements[1:]:
        is_major = element.tag == "article" or 2 * element.chars > root.chars
        wraps_article = element.has_headline and is_major
        is_boilerplate = element.is_furniture or (
            element.is_suspect and not wraps_article
        )
        if element.parent in containers and not is_boilerplate:
            outer = containers[element.parent]
            is_container = (
                element.tag in _CONTAINER_TAGS
                and element.lines > 1
                and outer.tag != "article"
            )
            containers[element] = (
                element if is_container or element.tag in ("article", "main") else outer
            )
    return containers


def _layout_lines(
    lines: list[Line], containers: dict[Element, Element], gap: int
) -> list[Line | None]:
    """Return the non-boilerplate lines, with None representing a blank line."""
    layout, container = [], None
    for line in lines:
        if line.block in containers:
            if containers[line.block] is not container:
                container = containers[line.block]
                layout += [None] * gap
            is_menu = (
                2 * line.plain_chars < len(line.text)
                and line.block.tag not in _PROSE_TAGS
            )
            layout.append(None if is_menu else line)
    return layout + [None] * gap


def _find_passages(html: str, window: int) -> list[_Passage]:
    lines, elements = strip_markup(html)
    containers = _find_containers(elements)
    layout = _layout_lines(lines, containers, window)
    prefix_sums = [
        0,
        *accumulate(max(line.plain_chars, 1) if line else 0 for line in layout),
    ]
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    passages, start = [], 0
    for end in (i for i, total in enumerate(window_sums) if not total):
        if end > start + 1:
            content = [line for line in layout[start:end] if line]
            passages.append(
                _Passage(
                    content, containers[content[0].block], max(window_sums[start:end])
                )
            )
        start = end
    return passages


def _score_passage(
    passage: _Passage, has_headline: bool, has_article: bool
) -> tuple[int, int]:
    """Score a passage by character count, boosted for article markup and for having the headline.

    On a page with article markup, the number of these signals takes precedence over length.
    """
    signals = has_headline + (passage.box.tag in ("article", "main"))
    return (
        signals * has_article,
        sum(x.plain_chars for x in passage.lines) * _ARTICLE_SIGNAL_WEIGHT**signals,
    )


def _is_continuation(passage: _Passage, main: _Passage, threshold: int) -> bool:
    """Check whether a passage is in the article's container or in a matching sibling container.

    Containers without a CSS class are indistinguishable, so their peak density must also be
    comparable to the article's.
    """
    container, main_container = passage.box, main.box
    if container is main_container:
        return passage.peak >= threshold or container.tag not in ("html", "body")
    if (container.parent, container.tag, container.style) != (
        main_container.parent,
        main_container.tag,
        main_container.style,
    ):
        return False
    is_dense = passage.peak >= max(2 * threshold, main.peak / 2)
    return container.tag == "section" or (
        container.tag == "div" and (container.style != "" or is_dense)
    )


def extract_article_text(html: str, window: int = 3, min_peak_chars: int = 120) -> str:
    """Extract the article text of one page, with one line per block.

    A passage is a candidate if ``window`` lines contain ``min_peak_chars`` non-link characters.
    This threshold is capped at the peak of the marked article, if any, or else of the page. The
    top-scoring candidate is the article. It extends across gaps to the end of its container and
    includes its headline.
    """
    passages = _find_passages(html, window)
    if not passages:
        return ""
    articles = [passage for passage in passages if passage.box.tag == "article"]
    threshold = min(
        min_peak_chars, max(passage.peak for passage in articles or passages)
    )
    headlined = {i for i, passage in enumerate(passages) if passage.from_headline()}
    headlined |= {i + 1 for i in headlined if passages[i].peak < min_peak_chars}
    candidates = (i for i, passage in enumerate(passages) if passage.peak >= threshold)
    main = passages[
        max(
            candidates,
            key=lambda i: _score_passage(passages[i], i in headlined, bool(articles)),
        )
    ]

    parts = {
        i
        for i, passage in enumerate(passages)
        if _is_continuation(passage, main, threshold)
    }
    first, last = min(parts), max(parts)
    selected = [
        passages[i]
        for i in range(first, last + 1)
        if i in parts or passages[i].peak >= threshold
    ]
    lines = [line for passage in selected for line in passage.lines]
    if first and not selected[0].from_headline():
        lines = passages[first - 1].from_headline() + lines
    return "\n".join(line.text for line in lines)


def extract_main_text(
    pages: DataFrame,
    keep: Sequence[str] | None = None,
    window: int = 3,
    min_peak_chars: int = 120,
) -> DataFrame:
    """Return the ``keep`` columns plus the main ``text`` of each ``html`` page, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages yield an empty string. Malformed markup is parsed on a
    best-effort basis. If two passages have the same score, the earlier one is chosen.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [
            [
                extract_article_text(html, window, min_peak_chars)
                for html in batch.to_pylist()
            ]
        ]

    return with_text_results(pages, extract_batch, "text string", "html", keep)
