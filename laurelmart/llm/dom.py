"""Parse the block structure of an HTML page in linear time, even if the markup is malformed."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Block tags start a new text block, void tags have no end tag, and non-text tags are never rendered as prose.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
FORM_CONTROL_TAGS = frozenset("button input select".split())

# Open blocks that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>(.*?)(?:</\1\s*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_HINT = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass
class Node:
    """A block element, or a ``#text`` node for a text run alongside other blocks.

    Only leaf nodes have ``text``. The counts cover the node's own content and exclude its children.
    """

    tag: str
    attributes: str
    parent: int
    depth: int
    text: str = ""
    link_chars: int = 0
    tags: int = 1
    controls: int = 0

    @property
    def tokens(self) -> list[str]:
        """Lowercase tokens from the attributes that describe the element's purpose."""
        semantic_attributes = ("class", "id", "role", "itemprop", "aria-label")
        values = (
            value
            for name, value in _ATTRIBUTE.findall(self.attributes)
            if name.lower() in semantic_attributes
        )
        return [token.lower() for value in values for token in _TOKEN.findall(value)]


class Page:
    """A parsed HTML page with its ``title`` and its ``nodes`` in document order (pre-order, root first).

    Inline elements are merged into the enclosing block, a line break ends a text run, and elements
    without visible text are dropped. Character references are decoded and whitespace is collapsed.
    A block at the very start of an inline element inherits that element's attributes.
    """

    def __init__(self, html: str) -> None:
        self.title = ""
        self.nodes = [Node("body", "", 0, 0)]
        self._block, self._hidden_from = 0, None
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = position = 0
        self._wrapping = ""
        html = html.removeprefix("\N{BYTE ORDER MARK}")
        for markup in _MARKUP.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            raw_tag, raw_text, is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or " ".join(_decode_entities(raw_text).split())
        self._add_text(html[position:])
        while self._open:
            self._close(self._open[-1][0])
        self._end_run()

    def _add_text(self, text: str) -> None:
        if self._hidden_from is None:
            self._pieces.append(_decode_entities(text))
            self._wrapping = self._wrapping if text.isspace() else ""
            if self._open_tags["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def _end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                depth = self.nodes[self._block].depth + 1
                self.nodes.append(
                    Node(
                        "#text",
                        "",
                        self._block,
                        depth,
                        text,
                        min(self._link_chars, len(text)),
                    )
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            implied_end_tags = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            if (
                self._hidden_from == len(self._open) - 1
                and self._open[-1][0] in implied_end_tags
            ):
                self._close(self._open[-1][0])
            while (
                self._hidden_from is None
                and self.nodes[self._block].tag in implied_end_tags
            ):
                self._close(self.nodes[self._block].tag)
        elif tag in ("br", "hr"):
            self._end_run()
        block = self.nodes[self._block]
        block.controls += tag in FORM_CONTROL_TAGS
        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            block.tags += 1
            return
        if self._hidden_from is None and (
            tag in NON_TEXT_TAGS or attributes and _is_hidden(attributes)
        ):
            self._hidden_from = len(self._open)
        is_node = tag in BLOCK_TAGS and self._hidden_from is None
        if is_node:
            self._end_run()
            self.nodes.append(
                Node(tag, attributes + self._wrapping, self._block, block.depth + 1)
            )
            self._block = len(self.nodes) - 1
        else:
            block.tags += 1
        self._wrapping = "" if is_node else attributes
        self._open.append((tag, is_node))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any elements still open inside it. Unmatched end tags are ignored."""
        closed_tag, self._wrapping = None, ""
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, is_node = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if self._hidden_from == len(self._open):
                self._hidden_from = None
            if is_node:
                self._end_block()

    def _end_block(self) -> None:
        self._end_run()
        block = self.nodes[self._block]
        num_descendants = len(self.nodes) - 1 - self._block
        self._block = block.parent
        if num_descendants == 0:
            self.nodes.pop()
            self.nodes[block.parent].tags += block.tags
            self.nodes[block.parent].controls += block.controls
        elif num_descendants == 1 and self.nodes[-1].tag == "#text":
            text_node = self.nodes.pop()
            block.text, block.link_chars = text_node.text, text_node.link_chars


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _is_hidden(attributes: str) -> bool:
    if not _HIDDEN_HINT.search(attributes):
        return False
    parsed_attributes = {
        name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
    }
    return "hidden" in parsed_attributes or bool(
        _HIDDEN_STYLE.search(parsed_attributes.get("style", ""))
    )
