"""A lenient HTML parser that produces text blocks and their enclosing elements.

Parsing is single-pass and non-recursive, so unclosed tags and arbitrarily deep nesting are safe.
Blocks and elements are listed in document order, so every element comes after its parent.
"""

import re
from collections import defaultdict
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements start a new text block. Void elements have no content.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)
        .*?(?:</(?P=raw)\s*>|\Z)
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Used to shorten numeric character references: no code point needs this many digits, and Python
# rejects very long digit strings when converting to int.
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{8})[0-9]*|&#0{8,}([0-9]*)")


class Element:
    """An HTML element with its document-order index (`number`) and nearest enclosing `block`."""

    def __init__(
        self, tag: str, raw_attributes: str, parent: "Element | None", number: int
    ):
        self.tag = tag
        self._markup = raw_attributes
        self.parent = parent
        self.number = number
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        is_link = tag == "a" and "href" in raw_attributes.lower()
        self.in_link = is_link or (parent is not None and parent.in_link)

    def attributes(self) -> dict[str, str]:
        matches = _ATTRIBUTE.findall(self._markup)
        return {name.lower(): "".join(values) for name, *values in matches}


class Page:
    """A parsed page: its `elements`, and its `blocks` as lists of (decoded text, element) pairs."""

    def __init__(self, html: str):
        self._current = Element("", "", None, 0)
        self.elements = [self._current]
        self.blocks: list[list[tuple[str, Element]]] = [[]]
        self._open = defaultdict(list)
        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["closes"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#0\1\2", text))
        if text:
            self.blocks[-1].append((text, self._current))

    def _break_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._break_block()
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close(self._current.block)
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._end("a")
        if tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            self._current = Element(tag, attributes, self._current, len(self.elements))
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag`. Inline formatting tags can't close nested blocks."""
        if tag in _BLOCK_TAGS:
            self._break_block()
        if self._open[tag]:
            element = self._open[tag][-1]
            is_formatting = tag in ("b", "em", "font", "i", "strong", "u")
            if not is_formatting or element.block is self._current.block:
                self._close(element)

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            if self._current.block is self._current:
                self._break_block()
            self._current = self._current.parent
