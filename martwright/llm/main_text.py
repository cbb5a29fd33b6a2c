"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and little link text. Each node gets a density score
that rewards both, and the node with the highest sum of child densities is the main content node.
The lowest density on its path to the body is the threshold for selecting additional subtrees.

Density cannot distinguish a long comment or a cookie notice from article text, so elements that
the markup identifies as boilerplate are pruned from the tree first.
"""

import math
import re
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.dom import (
    HEADING_TAGS,
    TEXT_TAG,
    Node,
    aggregate_child_counts,
    parse,
)
from martwright.llm.texts import map_texts

# Tags, ARIA roles, and words in class names and ids that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe the content and do not mark boilerplate.
_MODIFIER_WORDS = frozenset("category closed has is no open tag with without".split())
# An article header is content, unlike the page header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_TAGS = frozenset(["article", "main"])
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MENU_LINKS, _MENU_LINK_SHARE = 3, 2 / 3
_FRAME_CHARS, _FRAME_SHARE = 400, 0.9
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_COMMENT_HEADING_PATTERN = re.compile(
    r"(readers?'? )?comments( ?\(\d+\))?:?"
    r"|\d+ (comments?|responses?|reply|replies):?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content of the ``html`` column, one block per line.

    Character references are decoded, and whitespace within a block is collapsed. ``<br>`` ends a
    block. The text is empty if the page is null, empty or entirely boilerplate. Malformed,
    truncated and arbitrarily nested markup is supported.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn("text", map_texts("html", extract_batch, "string"))


def extract_page_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    nodes = parse(html, _is_inline_boilerplate)
    content = _remove_boilerplate(nodes)
    selected = _expand_selection(_find_densest_subtrees(content))
    for node in content:
        if node.parent in selected:
            selected.add(node)
    return "\n".join(
        node.text for node in content if node.tag == TEXT_TAG and node in selected
    )


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, weighted to favour nodes with low link density."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    n_links = max(node.links, 1)
    link_chars = max(node.link_chars, 1)
    weighted_link_chars = node.chars / max(node.chars - node.link_chars, 1) * link_chars
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    log_base = math.log(weighted_link_chars + expected_link_chars + math.e)
    return (
        node.chars
        / n_tags
        * math.log(node.chars / link_chars * n_tags / n_links, log_base)
    )


def _find_densest_subtrees(nodes: list[Node]) -> list[Node]:
    """Return the subtree with the highest density sum for each node that meets the threshold.

    The search is top-down, so the best subtree of the whole body comes first.
    """
    body = nodes[0]
    density = {node: composite_density(node, body) for node in nodes}
    density_sum = {
        node: sum(density[child] for child in node.children) for node in nodes
    }
    densest: dict[Node, Node] = {}
    for node in reversed(nodes):
        densest[node] = max(
            [node, *(densest[child] for child in node.children)], key=density_sum.get
        )
    threshold = min(density[node] for node in densest[body].path())
    subtrees, stack = [], [body]
    while stack:
        node = stack.pop()
        if density[node] >= threshold:
            subtrees.append(densest[node])
            stack.extend(node.children)
    return subtrees


def _expand_selection(subtrees: list[Node]) -> set[Node]:
    """Align the dense subtrees with the page structure so related short blocks are included."""
    main_node = subtrees[0]
    article = next((node for node in main_node.path() if node.tag == "article"), None)
    if article:
        return {article}
    semantic_nodes = [
        node for node in main_node.children if node.tag in _CONTENT_TAGS and node.chars
    ]
    if semantic_nodes and main_node.tag == "body":
        return set(semantic_nodes)
    selected = set(subtrees)
    for parent in {subtree.parent for subtree in subtrees if subtree.parent}:
        signatures = {
            _sibling_signature(child) for child in parent.children if child in selected
        } - {None}
        selected.update(
            child
            for child in parent.children
            if _sibling_signature(child) in signatures
        )
        for next_sibling, sibling in pairwise(reversed(parent.children)):
            if (
                sibling.tag == "h1"
                or sibling.tag in HEADING_TAGS
                and next_sibling in selected
            ):
                selected.add(sibling)
    return selected


def _sibling_signature(node: Node) -> tuple[str, str | None] | None:
    """Return the (tag, class) pair used to match sibling sections of an article, if any."""
    class_name = node.attributes.get("class")
    return (
        (node.tag, class_name) if class_name or node.tag in ("section", "p") else None
    )


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Prune boilerplate from the tree and return the remaining nodes with recomputed counts."""
    retained = {nodes[0]: None}
    wrappers = _find_content_wrappers(nodes)
    article_nodes = set()
    for node in nodes[1:]:
        if node.parent not in retained:
            continue
        if node.tag in _CONTENT_TAGS or node.parent in article_nodes:
            article_nodes.add(node)
        markers = _get_boilerplate_markers(node.tag, node.attributes) - (
            {"header"} if node in article_nodes else set()
        )
        if node in wrappers or not (
            markers or _is_menu(node) or _is_comment_section(node)
        ):
            retained[node] = None
    for node in retained:
        node.children = [child for child in node.children if child in retained]
    aggregate_child_counts(list(retained))
    return list(retained)


def _find_content_wrappers(nodes: list[Node]) -> set[Node]:
    """Find nodes that wrap the content despite any boilerplate markers, e.g. a page-wide form."""
    h1_ancestors: set[Node | None] = set()
    wrappers: set[Node] = set()
    for node in reversed(nodes):
        if node.tag == "h1" or node in h1_ancestors:
            h1_ancestors.add(node.parent)
        wraps_most_text = (
            node.tag in ("div", "form") and 2 * node.chars > nodes[0].chars
        )
        is_content = (
            node.tag == "main"
            or node in h1_ancestors
            and (wraps_most_text or node.tag == "article")
        )
        if is_content or node in wrappers:
            wrappers.update((node, node.parent or node))
    return wrappers or {node for node in nodes if _is_page_wrapper(node, nodes[0])}


def _is_page_wrapper(node: Node, body: Node) -> bool:
    """Check whether a node marked as a form or sidebar contains nearly all of a text-heavy page."""
    if (
        node.chars < _FRAME_SHARE * body.chars
        or node.chars - node.link_chars < _FRAME_CHARS
    ):
        return False
    return _get_boilerplate_markers(node.tag, node.attributes) in (
        {"form"},
        {"sidebar"},
    )


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the tag, role and class or id words that mark an element as boilerplate."""
    markers = {tag} & _BOILERPLATE_TAGS
    # Skip headings, whose ids are usually derived from their text.
    if attributes and tag not in HEADING_TAGS:
        markers |= {attributes.get("role")} & _BOILERPLATE_ROLES
        for name in " ".join(
            attributes.get(key, "") for key in ("class", "id")
        ).split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            if words & _ARTICLE_WORDS:
                words.discard("header")
            if not words & _MODIFIER_WORDS:
                markers |= words & _BOILERPLATE_WORDS
    return markers


def _is_inline_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    """Check whether an inline element is marked as boilerplate.

    Ids and the word "header" are ignored because anchors inside headings use them.
    """
    marker_attributes = {
        key: attributes[key] for key in ("class", "role") if key in attributes
    }
    return bool(
        marker_attributes
        and _get_boilerplate_markers(tag, marker_attributes) - {"header"}
    )


def _is_comment_section(node: Node) -> bool:
    """Check whether a node starts with a comment section heading."""
    if (
        not node.children
        or (first_child := node.children[0]).tag not in _SUBHEADING_TAGS
    ):
        return False
    return any(
        _COMMENT_HEADING_PATTERN.fullmatch(line.text) for line in first_child.children
    )


def _is_menu(node: Node) -> bool:
    """Check whether a node is a list of links whose non-heading children are mostly link text."""

    def is_mostly_links(element: Node) -> bool:
        return element.link_chars >= _MENU_LINK_SHARE * element.chars

    if node.links < _MENU_LINKS or not is_mostly_links(node):
        return False
    return all(
        child.tag in HEADING_TAGS or is_mostly_links(child) for child in node.children
    )
