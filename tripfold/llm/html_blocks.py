"""Parse possibly malformed HTML into text blocks and their containing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Tag names from the HTML standard, grouped by how they affect text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open block elements it implicitly closes, in addition to <p>.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
} | dict.fromkeys(HEADINGS, HEADINGS)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Long numeric character references are truncated because Python rejects integer strings with
# thousands of digits. Eight digits already exceed the maximum code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``names`` holds its lowercased class, id and role attributes."""

    tag: str
    names: str
    parent: "Element | None"


class Block(NamedTuple):
    """Text between two block boundaries. ``link_chars`` counts the characters inside links."""

    text: str
    link_chars: int
    element: Element


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    unseen: bool


def parse_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Return the block-level elements (parents first) and visible text blocks in document order.

    Decodes character references and collapses whitespace. A line break element ends a block.
    Missing end tags are inferred and unmatched ones are ignored. Runs in time linear in page size.
    """
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP.search(page, pos):
        parser.text(page[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if markup["closing"]:
            parser.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, pos)
            pos = end_match.start() if end_match else len(page)
        else:
            parser.start(tag, markup["attributes"])
    parser.text(page[pos:])
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser:
    def __init__(self):
        self.elements = [Element("body", "", None)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("body", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].unseen:
            text = (
                html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pieces.append(text)
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(text.split()))

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            if tag in ("br", "hr"):
                self.end_block()
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1].element.tag
            ) == "p" or open_tag in _IMPLICIT_CLOSE_RULES.get(tag, ()):
                self.end(open_tag)
        attributes = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        _, element, in_link, is_hidden = self._open[-1]
        if tag in _BLOCK_TAGS:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            element = Element(tag, names.strip(), element)
            self.elements.append(element)
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _OpenElement(
                tag, element, in_link, is_hidden or _is_hidden(tag, attributes)
            )
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_block()
        if not self._open_tags[tag]:
            return
        if (
            tag not in _BLOCK_TAGS
            and tag not in _HIDDEN_TAGS
            and self._open[-1].tag in _BLOCK_TAGS
        ):
            # A misnested inline end tag must not close the current block element.
            return
        while True:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._link_chars, self._open[-1].element))
        self._pieces, self._link_chars = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
