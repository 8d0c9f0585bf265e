"""Lenient HTML parser that extracts text in document order and hashes each element's subtree."""

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from squallcast.llm.html_names import (
    BLOCK_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    LAYOUT_TAGS,
    classify_start_tag,
)

# Void tags have no content. The content of raw text tags is neither parsed as markup nor extracted as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
_CELL_TAGS = frozenset({"td", "th"})
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": (_CELL_TAGS, {"table"}),
    "th": (_CELL_TAGS, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}
# End tags that also close any unclosed block elements nested inside them.
_CLOSING_TAGS = BLOCK_TAGS | BOILERPLATE_TAGS

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
         |!--(?:-?>|.*?(?:--!?>|\Z))
         |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# Python's int() rejects strings with thousands of digits. Truncate to eight, which already exceeds any code point.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the text fragments in [``start``, ``end``), with its character counts."""

    tag: str
    start: int
    is_furniture: bool = False
    mark: str = ""
    classes: str = ""
    in_article: bool = False
    end: int = 0
    subtree_hash: int = 0
    chars: int = 0
    link_chars: int = 0
    paragraph_chars: int = 0
    children: list[str] = field(default_factory=list)

    @property
    def is_layout(self) -> bool:
        """Whether this is a layout container outside the article, as opposed to prose or article content."""
        return self.tag in LAYOUT_TAGS and not self.in_article

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start and other.end <= self.end


class HtmlTree:
    """A parsed page: its text ``fragments``, with None at block boundaries, and the ``elements`` that contain text.

    Elements are listed in post-order. A subtree hash covers tags and text. Attributes and comments are excluded
    because they vary between pages of the same site (e.g. the active menu item or tracking IDs).
    """

    def __init__(self, markup: str):
        self.fragments: list[str | None] = []
        self.elements: list[Element] = []
        self.root = Element("", 0)
        self._open = [self.root]
        self._open_tags = Counter()
        markup = markup.removeprefix("\N{BYTE ORDER MARK}")
        position = 0
        while match := _MARKUP_PATTERN.search(markup, position):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            if tag := (match[2] or "").lower():
                if match[1]:
                    self._end(tag)
                elif tag in _RAW_TEXT_TAGS and not match[3].endswith("/"):
                    position = (
                        _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
                    )
                else:
                    self._start(tag, match[3])
        self._add_text(markup[position:])
        while len(self._open) > 1:
            self._close()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
        self.fragments.append(text)
        if stripped := text.strip():
            self._open[-1].children.append(stripped)
            self._open[-1].chars += len(stripped)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag == "hr":
            self._close_nearest(
                {"p"} | HEADING_TAGS if tag in HEADING_TAGS else {"p"}, _CELL_TAGS
            )
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.fragments.append(None)
        # An unquoted href can end in a slash, so <a> is never treated as self-closing.
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        element = Element(
            tag,
            len(self.fragments),
            *classify_start_tag(tag, attributes, self._open[-1].in_article),
        )
        element.in_article = bool(element.mark) or self._open[-1].in_article
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close_nearest(
                HEADING_TAGS if tag in HEADING_TAGS else {tag},
                () if tag in _CLOSING_TAGS else BLOCK_TAGS,
            )
        if tag in ("p", "br"):
            self.fragments.append(None)

    def _close_nearest(
        self, tags: Collection[str], boundary_tags: Collection[str]
    ) -> None:
        """Close the innermost open element in ``tags`` and its descendants, unless a boundary tag is reached first."""
        if any(map(self._open_tags.get, tags)):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag in tags:
                    while len(self._open) > depth:
                        self._close()
                    return
                if self._open[depth].tag in boundary_tags:
                    return

    def _close(self) -> None:
        element, parent = self._open.pop(), self._open[-1]
        self._open_tags[element.tag] -= 1
        element.end = len(self.fragments)
        if element.tag in BLOCK_TAGS:
            self.fragments.append(None)
        if not element.chars:
            return
        content = "\0".join([element.tag, *element.children])
        element.subtree_hash = (
            xxh3_64_intdigest(content.encode(), element.in_article) >> 1
        )
        element.children.clear()
        if element.tag == "p":
            element.paragraph_chars = element.chars
        parent.children.append(f"<{element.subtree_hash}>")
        parent.chars += element.chars
        parent.paragraph_chars += element.paragraph_chars
        # Count link text only toward the innermost container, so a long menu doesn't inflate the page's link density.
        if not element.is_furniture and not element.is_layout:
            parent.link_chars += (
                element.chars if element.tag == "a" else element.link_chars
            )
        self.elements.append(element)


def find_outermost_elements(elements: Collection[Element]) -> list[Element]:
    """Return the elements that are not nested in any other given element, in document order."""
    outermost = []
    for element in sorted(elements, key=lambda element: (element.start, -element.end)):
        if not outermost or element.start >= outermost[-1].end:
            outermost.append(element)
    return outermost
