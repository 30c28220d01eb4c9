"""Parse HTML into lines of plain text, each linked to its enclosing block element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Matches a comment, a non-content element (script, style, etc.), a tag, or a declaration.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\b[^>]*>?|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Void elements, elements that start a new line, and items implicitly closed by a same-tag sibling.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_ITEM_TAGS = frozenset("dd dt li td th tr".split())

# Tags, and keywords in a class, id or role, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer footer
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with totals aggregated over its subtree."""

    tag: str
    parent: Element | None = None
    style: str = ""
    is_furniture: bool = False
    is_suspect: bool = False
    chars: int = 0
    lines: int = 0
    has_headline: bool = False


class Line(NamedTuple):
    """A line of text, with its non-link character count and enclosing block element."""

    text: str
    plain_chars: int
    block: Element


def _open_element(
    tag: str, attributes: str, parent: Element, in_article: bool
) -> Element:
    """Create an element from a start tag and set its boilerplate flags.

    Boilerplate tags and hidden elements are definite boilerplate (``is_furniture``). Forms and
    class, id or role keyword matches are only possible boilerplate (``is_suspect``).
    """
    element = Element(
        tag, parent, is_suspect=tag == "form", has_headline=tag in ("h1", "main")
    )
    element.is_furniture = tag in _BOILERPLATE_TAGS or (
        tag == "header" and not in_article
    )
    if attributes and tag not in ("html", "body", "main"):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        element.style = attrs.get("class", "")
        identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        keywords = {part.lower() for part in _NAME_PART_PATTERN.findall(identifiers)}
        element.is_suspect |= bool(
            keywords & _BOILERPLATE_NAMES or "header" in keywords and not in_article
        )
        element.is_furniture |= "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        )
    return element


class _PageParser:
    """Tracks element nesting as a browser would, including omitted end tags."""

    def __init__(self) -> None:
        self.elements = [Element("html")]
        self.lines: list[Line] = []
        self._open, self._blocks = self.elements[:], self.elements[:]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._muted = 0

    def text(self, raw: str) -> None:
        if raw and not self._muted:
            self._parts.append(text := _decode_entities(raw))
            if self._depths["a"]:
                self._link_chars += len(" ".join(text.split()))

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            line = Line(text, max(len(text) - self._link_chars, 0), self._blocks[-1])
            line.block.chars += line.plain_chars
            line.block.lines += 1
            self.lines.append(line)
        self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            current_tag = self._blocks[-1].tag
            if (current_tag == "p" and tag != "br") or (
                current_tag == tag and tag in _ITEM_TAGS
            ):
                self.end(current_tag)
        elif tag == "a":
            self.end(tag)
        if tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        in_article = bool(self._depths["article"] or self._depths["main"])
        element = _open_element(tag, attributes, self._blocks[-1], in_article)
        self._open.append(element)
        self._depths[tag] += 1
        if tag in _BLOCK_TAGS:
            self.elements.append(element)
            self._blocks.append(element)
        else:
            self._muted += element.is_furniture or element.is_suspect

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            element = self._open.pop()
            self._depths[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self.end_line()
                self._blocks.pop()
            else:
                self._muted -= element.is_furniture or element.is_suspect


def _decode_entities(raw: str) -> str:
    """Decode HTML character references, including numeric ones too long for ``int`` to parse."""
    if "&#" in raw:
        raw = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw)
    return unescape(raw)


def strip_markup(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's text lines and block elements in document order. Accepts malformed HTML."""
    parser, pos = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        parser.text(html[pos : match.start()])
        pos = match.end()
        if match["end"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["attributes"])
    parser.text(html[pos:])
    parser.end_line()
    for element in reversed(parser.elements[1:]):
        if not element.is_furniture:
            element.parent.chars += element.chars
            element.parent.lines += element.lines
            element.parent.has_headline |= element.has_headline
    return parser.lines, parser.elements
