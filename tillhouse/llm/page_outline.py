"""Lenient HTML parsing into a tree of container nodes and their text blocks."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_CONTAINERS = frozenset("button select svg".split())
_CONTAINERS = _INLINE_CONTAINERS | frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table td "
    "ul".split()
)
_PARAGRAPHS = frozenset(
    "address blockquote caption dd dt figcaption hgroup legend li p pre summary tbody tfoot th thead tr".split()
)
_BLOCKS = _CONTAINERS | HEADINGS | _PARAGRAPHS
_EMPTY_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCKS - _INLINE_CONTAINERS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])(.*?)(?:</\1\s*>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")
_DIGITS_PATTERN = re.compile(r"\d+")
_HOST_PATTERN = re.compile(
    r"\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """A container element. ``names`` holds its class, id and role values; ``children`` counts child nodes by label.

    ``key`` is a hash of the host and DOM path, so it is stable across pages of the same host.
    """

    key: int
    parent: int
    tag: str = ""
    names: tuple[str, ...] = ()
    link_chars: int = 0
    children: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A text block with its node index (``place``), its block-level tag and the tag of the element it starts in."""

    place: int
    text: str
    tag: str
    first_tag: str


class _Element(NamedTuple):
    """An open element with its node index (``place``) and the stack depth of the innermost open block."""

    tag: str
    place: int
    block_depth: int
    in_link: bool


class Outline:
    """A parsed page: its ``title``, ``nodes`` (parents before children) and ``blocks`` (in document order).

    Paragraphs and headings without a class, id or role belong to the enclosing container, as do inline elements
    unless ``is_separate_node(names)`` is true. Hidden elements get the name ``hidden``. Scripts, styles and comments
    are dropped, character references are decoded, and whitespace is collapsed. Unclosed and unmatched tags are
    tolerated. A page without a host is treated as its own site.
    """

    def __init__(
        self,
        url: str | None,
        html: str | None,
        is_separate_node: Callable[..., bool] = lambda names: False,
    ):
        host = _HOST_PATTERN.match(url or "")
        self.title = ""
        self.nodes = [Node(fingerprint(host[1].lower() if host else html or ""), -1)]
        self.blocks: list[Block] = []
        self._stands_apart = is_separate_node
        self._open = [_Element("", 0, 0, False)]
        self._n_open = Counter()
        self._pieces, self._first_tag = [], ""

        leading_text, *parts = _MARKUP_PATTERN.split(html or "")
        self._add_text(leading_text)
        for raw_tag, raw_text, closing, tag, attributes, text in zip(
            *(parts[group::6] for group in range(6))
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(
                    _decode_entities(raw_text.partition(">")[2]).split()
                )
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        text = _decode_entities(text)
        if not self._pieces:
            if not text.strip():
                return
            self._first_tag = element.tag
        self._pieces.append(text)
        if element.in_link:
            self.nodes[element.place].link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(self._open[-1].place, text, self._block_tag(), self._first_tag)
            )
            self._pieces.clear()

    def _block_tag(self) -> str:
        return self._open[self._open[-1].block_depth].tag

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _EMPTY_TAGS or (
            attributes.endswith("/") and (tag == "svg" or self._n_open["svg"])
        ):
            return
        is_block = tag in _BLOCKS
        if is_block:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block_tag(), ()):
                self._end(self._block_tag())

        _, node_index, block_depth, in_link = self._open[-1]
        names = _extract_element_names(attributes) if attributes else ()
        if tag in _CONTAINERS or (names and (is_block or self._stands_apart(names))):
            self._end_block()
            node_index = self._add_node(node_index, tag, names)
        self._n_open[tag] += 1
        is_link = tag == "a" and self._block_tag() != "h1"
        self._open.append(
            _Element(
                tag,
                node_index,
                len(self._open) if is_block else block_depth,
                in_link or is_link,
            )
        )

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        if not self._n_open[tag]:
            return
        # An inline end tag never closes a block-level element.
        stop_depth = 0 if tag in _BLOCKS else self._open[-1].block_depth
        for depth in range(len(self._open) - 1, stop_depth, -1):
            if self._open[depth].tag == tag:
                if self._open[depth - 1].place != self._open[-1].place:
                    self._end_block()
                while len(self._open) > depth:
                    self._n_open[self._open.pop().tag] -= 1
                return

    def _add_node(self, parent_index: int, tag: str, names: tuple[str, ...]) -> int:
        label = ".".join([tag, *names])
        parent_node = self.nodes[parent_index]
        ordinal = parent_node.children[label] = parent_node.children.get(label, 0) + 1
        self.nodes.append(
            Node(
                fingerprint(f"{parent_node.key}/{label}/{ordinal}"),
                parent_index,
                tag,
                names,
            )
        )
        return len(self.nodes) - 1


def fingerprint(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text)) if "&" in text else text


def _extract_element_names(attributes: str) -> tuple[str, ...]:
    """Return an element's class, id and role values, normalizing numbers to 0 because they vary between pages."""
    names = []
    for attribute, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute = attribute.lower()
        value = "".join(values)
        if attribute in ("class", "id", "role"):
            names += _DIGITS_PATTERN.sub("0", value).split()
        elif attribute == "hidden" or (
            attribute == "style" and "display:none" in value.replace(" ", "").lower()
        ):
            names.append("hidden")
    return tuple(names)
