"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its proportion of links. Its density sum is the total of its
children's densities, so it peaks at nodes with many paragraphs as children. The subtree with the highest sum is the
article, and the minimum density on the path from it to the body is the threshold for including additional subtrees.
Elements marked up as boilerplate (menus, adverts, comments, etc.) count as links and are never selected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from keyscout.llm.batches import null_to_empty, apply_arrow_udf
from keyscout.llm.dom import BOILERPLATE_TAGS, HEADINGS, TEXT, Node, parse_blocks

# Tags that make up article content, as opposed to layout containers.
PROSE_TAGS = frozenset(
    [TEXT, *HEADINGS, *"blockquote dd dl dt figcaption figure li ol p pre ul".split()]
)

# Density sum multipliers for nodes inside an element marked up as the article, and inside the smallest element
# that contains the headline plus at least MIN_STORY_CHARS characters of other text.
ARTICLE_BONUS = 10
HEADLINE_BONUS = 4
MIN_STORY_CHARS = 100

# A subtree outside the article is included only if its density sum reaches this fraction of the maximum.
MIN_SHARE = 0.4

# Minimum link count and fraction of link text for a subtree to be classified as a menu.
MENU_MIN_LINKS = 3
MENU_LINK_SHARE = 0.7


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Apply `main_text` to each (`page_id`, `url`, `html`) row and return (`page_id`, `url`, `text`)."""
    return pages.select("page_id", "url", main_text("html").alias("text"))


def main_text(html: Column | str) -> Column:
    """Extract a page's article, one block per line, decoding character references and collapsing whitespace.

    Pages of any length and depth are parsed in full, and malformed markup is repaired. A null or boilerplate-only
    page yields an empty string. Ties between subtrees go to the outermost, then to the first in document order.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(article_of, pages.to_pylist()), pa.string())

    return apply_arrow_udf(
        extract_batch, make_valid_utf8(null_to_empty(html)), "string"
    )


def article_of(html: str) -> str:
    """Extract the main text of a single page."""
    nodes = parse_blocks(html)
    _propagate_boilerplate(nodes)
    _compute_densities(nodes)
    content = [node for node in nodes if not node.is_furniture]
    return "\n".join(
        node.text
        for node in _select_content_nodes(content, _weighted_density_sums(content))
        if node.text
    )


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled by a log factor that favours low link density relative to the body."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    links = max(node.links, 1)
    link_chars = max(node.link_chars, 1)
    link_penalty = node.chars / max(node.chars - node.link_chars, 1) * link_chars
    base = math.log(link_penalty + body.link_chars / body.chars * node.chars + math.e)
    return node.chars / tags * math.log(node.chars / link_chars * tags / links, base)


def _path_to_root(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate the boilerplate flag to descendants, except from wrappers such as a form around the whole page."""
    non_link_chars = {node: node.chars - node.link_chars for node in nodes}
    has_headline, has_article = set(), set()
    for node in reversed(nodes[1:]):
        non_link_chars[node.parent] += non_link_chars[node]
        if node.tag == "h1" or node in has_headline:
            has_headline.add(node.parent)
        if (
            node.tag == "main"
            or node in has_article
            or (node.is_article and node in has_headline)
        ):
            has_article.add(node.parent)
    for node in nodes[1:]:
        is_wrapper = (
            node in has_headline
            and node.tag not in BOILERPLATE_TAGS
            and non_link_chars[node] > non_link_chars[nodes[0]] / 2
        )
        node.is_furniture = node.parent.is_furniture or (
            node.is_furniture and not (is_wrapper or node in has_article)
        )


def _compute_densities(nodes: list[Node]) -> None:
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.tags += node.tags
        node.parent.link_chars += node.chars if node.is_furniture else node.link_chars
        node.parent.links += node.tags if node.is_furniture else node.links
    for node in nodes:
        node.density = composite_density(node, nodes[0])
        if node.parent and not node.is_furniture:
            node.parent.density_sum += node.density


def _weighted_density_sums(content: list[Node]) -> dict[Node, float]:
    headline = next(
        (
            node
            for node in content
            if node.tag == "h1" and node.link_chars < node.chars / 2
        ),
        None,
    )
    containers = (
        node
        for node in _path_to_root(headline)
        if node.chars - node.link_chars >= headline.chars + MIN_STORY_CHARS
    )
    headline_subtree = {next(containers, content[0])}
    scores = {}
    for node in content:
        if node.parent in headline_subtree:
            headline_subtree.add(node)
        bonus = ARTICLE_BONUS if node.in_article else 1
        scores[node] = (
            node.density_sum
            * bonus
            * (HEADLINE_BONUS if node in headline_subtree else 1)
        )
    return scores


def _select_content_nodes(content: list[Node], scores: dict[Node, float]) -> list[Node]:
    """Select the nodes of the top-scoring subtree and of subtrees that meet the threshold, excluding menus."""
    best = max(scores, key=scores.get)
    path = list(_path_to_root(best))
    threshold = min(node.density for node in path)
    # The top-scoring node may be only part of the article, such as one long paragraph or the body under its headline.
    article_node = next(
        (node for node in path if node.is_article and node.tag != "main"), None
    )
    root = article_node or next(node for node in path if node.tag not in PROSE_TAGS)
    roots = (
        {root}
        if article_node
        else {
            root,
            *_find_additional_subtrees(
                scores, root, threshold, MIN_SHARE * scores[best]
            ),
        }
    )

    selected = {}
    for node in content:
        is_menu = (
            node.links >= MENU_MIN_LINKS
            and node.link_chars >= MENU_LINK_SHARE * node.chars
        )
        has_prose = (
            node.density_sum > node.chars - node.link_chars > 0
            and node.density_sum >= threshold
        )
        if node is root or (
            (node in roots or node.parent in selected) and (has_prose or not is_menu)
        ):
            selected[node] = None
    return list(selected)


def _find_additional_subtrees(
    scores: dict[Node, float], root: Node, threshold: float, min_score: float
) -> Iterator[Node]:
    """Yield other parts of an unmarked article, traversing from the body through nodes that meet the threshold."""
    path_nodes = set(_path_to_root(root))
    reachable = set(path_nodes)
    headline_parents = {node.parent for node in scores if node.tag == "h1"}
    for node in scores:
        if (
            node in path_nodes
            or node.parent not in reachable
            or node.in_article != root.in_article
        ):
            continue
        if node.parent is root.parent and _is_article_continuation(
            node, root, node in headline_parents
        ):
            yield node
        elif node.density >= threshold:
            reachable.add(node)
            if scores[node] >= min_score and node.tags > 2:
                yield node


def _is_article_continuation(sibling: Node, root: Node, has_headline: bool) -> bool:
    """Return whether the article's sibling is its headline, a paragraph in the same container, or a similar section."""
    is_similar = (sibling.tag, sibling.style_class) == (root.tag, root.style_class)
    is_prose = (has_headline or sibling.tag in PROSE_TAGS) and root.parent.tag != "body"
    is_candidate = (
        sibling.tag == "h1"
        or is_prose
        or (is_similar and (root.tag == "section" or root.style_class))
    )
    return bool(is_candidate) and sibling.link_chars < sibling.chars / 2
