"""Parse HTML into a tree of block elements with visible text blocks as leaves."""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from martwright.llm.markup import EndTag, StartTag, tokenize_html

# Given a tag and its attributes, returns whether the element is boilerplate, such as a menu or ad.
BoilerplatePredicate = Callable[[str, dict[str, str]], bool]

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements. All others are treated as inline formatting.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, controls or fallback content rather than readable text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
# Open elements that each start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """An element or text block, with counts aggregated over its subtree."""

    tag: str
    parent: "Node | None" = None
    attributes: dict[str, str] = field(default_factory=dict)
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0

    def path(self) -> list["Node"]:
        """Return this node and its ancestors, up to the body."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


def parse(
    html: str, is_boilerplate: BoilerplatePredicate = lambda tag, attributes: False
) -> list[Node]:
    """Parse HTML and return all nodes in document order, starting with the body.

    Malformed markup is repaired much as it is in browsers.

    Inline elements get no node, so ``is_boilerplate`` is applied to them during parsing. Inline
    boilerplate is dropped if it makes up an entire text block, but kept within a sentence. Custom
    elements flagged as boilerplate are treated as blocks.
    """
    builder = _TreeBuilder(is_boilerplate)
    for token in tokenize_html(html):
        if isinstance(token, StartTag):
            builder.start(*token)
        elif isinstance(token, EndTag):
            builder.end(token.name)
        else:
            builder.text(token)
    builder.close()
    aggregate_child_counts(builder.nodes)
    return builder.nodes


def aggregate_child_counts(nodes: list[Node]) -> None:
    """Recompute each element's counts from its current children."""
    for node in reversed(nodes):
        if node.tag != TEXT_TAG:
            node.chars = node.link_chars = node.tags = node.links = 0
            for child in node.children:
                node.chars += child.chars
                node.link_chars += child.link_chars
                node.links += child.links
                node.tags += child.tags + (child.tag != TEXT_TAG)


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    block_depth: int
    is_in_link: bool = False
    is_unread: bool = False
    is_aside: bool = False


class _TreeBuilder:
    """Builds the tree with an explicit stack, so deep nesting cannot hit the recursion limit."""

    def __init__(self, is_boilerplate: BoilerplatePredicate) -> None:
        self.nodes = [Node("body")]
        self._is_furniture = is_boilerplate
        self._open = [_OpenElement("body", self.nodes[0], 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._own_chars = self._link_chars = self._links = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr"):
            self._end_text()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        is_boilerplate = tag not in _BLOCK_TAGS and self._is_furniture(tag, attributes)
        is_block = tag in _BLOCK_TAGS or is_boilerplate and "-" in tag
        if is_block:
            self._end_text()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                top := self._open[-1]
            ).block.tag == "p" or top.block.tag in tags_to_close:
                self._close_from(top.block_depth)
        elif tag == "a":
            self.end("a")
        self._push(tag, attributes, is_block, is_boilerplate)

    def end(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            closes_inline_only = depths[-1] > self._open[-1].block_depth
            if closes_inline_only or self._is_block(depths[-1]) or tag in _SKIPPED_TAGS:
                self._close_from(depths[-1])

    def text(self, data: str) -> None:
        if not (top := self._open[-1]).is_unread:
            self._pieces.append(data)
            num_chars = len(data.strip())
            self._link_chars += num_chars * top.is_in_link
            self._own_chars += num_chars * (not top.is_aside)

    def close(self) -> None:
        self._close_from(1)
        self._end_text()

    def _is_block(self, depth: int) -> bool:
        return self._open[depth].block_depth == depth

    def _push(
        self, tag: str, attributes: dict[str, str], is_block: bool, is_boilerplate: bool
    ) -> None:
        _, block, block_depth, is_in_link, is_skipped, is_in_boilerplate = self._open[
            -1
        ]
        is_link = tag == "a" and "href" in attributes
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        is_skipped = is_skipped or tag in _SKIPPED_TAGS or bool(is_hidden)
        # Inside <pre>, a class such as "comment" is syntax highlighting, not boilerplate.
        is_in_boilerplate = (
            (is_in_boilerplate or is_boilerplate)
            and not is_block
            and not self._depths.get("pre")
        )
        if is_block:
            block = self._add(tag, attributes=attributes)
            block_depth = len(self._open)
        self._links += is_link and not is_skipped
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                block,
                block_depth,
                is_in_link or is_link,
                is_skipped,
                is_in_boilerplate,
            )
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._is_block(len(self._open) - 1):
                self._end_text()
            self._depths[self._open.pop().tag].pop()

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            links, self._links = self._links, 0
            if self._own_chars:
                node = self._add(
                    TEXT_TAG, text=text, chars=len(text), tags=links, links=links
                )
                node.link_chars = min(self._link_chars, len(text))
        self._pieces, self._own_chars, self._link_chars = [], 0, 0

    def _add(self, tag: str, **fields) -> Node:
        node = Node(tag, self._open[-1].block, **fields)
        node.parent.children.append(node)
        self.nodes.append(node)
        return node
