"""Parse HTML, including malformed markup, into a sequence of text blocks that reference their enclosing elements."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new text block. Other elements are treated as inline and excluded from tag paths.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Elements whose content is not rendered as page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object select svg template video".split()
)

# Matches all markup. Unlike Python's built-in parser, this accepts any input and never treats truncated markup as text.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
           | [!?/][^>]*>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Maps a start tag to the open elements it implicitly closes when their end tags are missing.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 256

# Overlong numeric character references are treated as invalid, because Python can fail to convert them to integers.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's blocks from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = None
    start: int = 0
    end: int = 0

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Block:
    """A text block with character references decoded and whitespace collapsed. ``linked`` is its link text length."""

    text: str
    linked: int
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse a page into blocks and elements, in document order. The first element is the body, even without its tag."""
    html = _OVERLONG_CHAR_REF.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    builder, position = _PageBuilder(), 0
    for markup in _MARKUP.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["slash"]:
            builder.end_tag(markup["tag"].lower())
        elif markup["tag"]:
            builder.start_tag(markup["tag"].lower(), markup["attributes"])
    builder.add_text(html[position:])
    builder.close()
    return builder.blocks, builder.elements


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(text)
    }


class _PageBuilder:
    """Accumulates blocks and elements while a page is parsed."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("body")]
        self._open = self.elements[:1]
        self._unseen: list[str] = []
        self._pieces: list[str] = []
        self._linked = 0
        # Nesting depth at which the current link started. An unclosed link ends with its enclosing element.
        self._link_depth = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if self._unseen:
            if (tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS) and len(
                self._unseen
            ) < _MAX_DEPTH:
                self._unseen.append(tag)
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._open[-1].tag in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
                or len(self._open) > _MAX_DEPTH
            ):
                self._end_elements(len(self._open) - 1)
            self.elements.append(
                Element(
                    tag, _parse_attributes(attributes), self._open[-1], len(self.blocks)
                )
            )
            self._open.append(self.elements[-1])
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in _SKIPPED_TAGS and not attributes.endswith("/"):
            self._unseen.append(tag)

    def end_tag(self, tag: str) -> None:
        if tag in self._unseen:
            while self._unseen.pop() != tag:
                continue
        elif tag in _BLOCK_TAGS:
            self._end_block()
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    self._unseen.clear()
                    self._end_elements(depth)
                    break
        elif tag == "a":
            self._link_depth = 0

    def add_text(self, text: str) -> None:
        if text and not self._unseen:
            self._pieces.append(unescape(text))
            if self._link_depth:
                self._linked += len(self._pieces[-1].strip())

    def close(self) -> None:
        self._end_block()
        self._end_elements(0)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._linked, len(text)), self._open[-1])
                )
            self._pieces, self._linked = [], 0

    def _end_elements(self, depth: int) -> None:
        for element in self._open[depth:]:
            element.end = len(self.blocks)
        del self._open[depth:]
        if self._link_depth > depth:
            self._link_depth = 0
