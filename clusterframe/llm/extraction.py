"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

1. Compute each node's density: characters per tag, penalized by link ratio and boilerplate signals.
   Low-confidence text counts as link text when scoring its ancestors.
2. Choose the node whose children have the largest density sum as the content root. Clear any
   penalties on that node and its ancestors.
3. Use the minimum density on the path from the body to the content root as the threshold, and
   select sibling subtrees along the path that meet it. Nodes outside the element containing the
   title get low confidence. Sibling sections with the same tag and classes are evaluated by their
   children, since tables and ads dilute their density. Prose-only containers under the title are
   kept regardless of length.
4. Keep a low-confidence subtree only if its penalized density sum is comparable to the content
   root's. Weak boilerplate signals are ignored within the article's own text.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from clusterframe.llm.dom import (
    HEADINGS,
    HINTED,
    LANDMARKS,
    NAMED,
    Node,
    with_ancestors,
    parse_page,
    filter_by_tag,
)
from clusterframe.llm.furniture import (
    MIN_MENU_LINKS,
    PROSE_TAGS,
    NodeConfidence,
    find_nodes_outside,
    filter_by_confidence,
    link_counts,
    score_nodes,
)
from clusterframe.llm.support.batches import limit_arrow_batches
from clusterframe.llm.support.tables import text_or_empty

# Lists and tables naturally have few characters per tag, so they need not be dense among paragraphs.
_LISTINGS = {"dl", "ol", "table", "ul"}

# Fraction of the content root's density sum that a low-confidence subtree must reach to be kept.
_COMPETING_CONTENT_RATIO = 0.25


class Densities(NamedTuple):
    """Per-node cumulative confidence from the body down, text density, and sum of child densities."""

    weight: dict[Node, float]
    density: dict[Node, float]
    sums: dict[Node, float]

    @classmethod
    def of(cls, nodes: list[Node], confidence: NodeConfidence) -> Self:
        """Compute the density metrics for a page."""
        link_chars, links = link_counts(nodes, confidence)
        page_link_ratio = link_chars[nodes[0]] / max(nodes[0].chars, 1)
        weight = {None: 1.0}
        density = {}
        sums = defaultdict(float)
        for node in nodes:
            weight[node] = weight[node.parent] * confidence[node]
            density[node] = _composite_density(
                node, link_chars[node], links[node], page_link_ratio, weight[node]
            )
            sums[node.parent] += density[node]
        return cls(weight, density, sums)


def extract_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Extract the main text of each full HTML page into `output_col`, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; `<br>` ends a block. Null or empty pages, and pages without an article, yield an
    empty string. Pages are parsed in full regardless of length or depth, and ties between subtrees
    go to the first. All rows and columns are kept, but an existing `output_col` is replaced.
    """
    limit_arrow_batches(pages.sparkSession)

    @arrow_udf("string")
    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in html], pa.string())

    return pages.withColumn(output_col, extract_batch(text_or_empty(html_col)))


def main_text(html: str) -> str:
    """Extract the main text of a single HTML page."""
    nodes = parse_page(html)
    confidence, menus = score_nodes(nodes)
    content_root = find_content_root(nodes, Densities.of(nodes, confidence))
    selected = (
        _select_article_nodes(nodes, confidence, menus, content_root)
        if content_root
        else ()
    )
    return "\n".join(node.text for node in nodes if node.text and node in selected)


def find_content_root(nodes: list[Node], densities: Densities) -> Node | None:
    """Return the node with the largest sum of child densities, taking the first on a tie.

    Return None for a boilerplate-only page: one whose total text density, with confidence penalties
    applied twice, is below that of a single character.
    """
    weight, density, sums = densities
    has_text = sum(weight[run] * density[run] for run in filter_by_tag(nodes, "")) >= 1
    return max(nodes, key=sums.__getitem__) if has_text else None


def _select_article_nodes(
    nodes: list[Node], confidence: NodeConfidence, menus: set[Node], content_root: Node
) -> set[Node]:
    """Select the nodes of the article that contains `content_root`."""
    body = nodes[0]
    path = list(_path_to_body(content_root))
    confidence = confidence | dict.fromkeys(path, 1.0)
    candidates = filter_by_confidence(nodes, confidence)
    title_containers = with_ancestors(
        filter_by_tag(candidates, "h1") or filter_by_tag(candidates, "h2")
    )
    prose_nodes = _find_prose_nodes(candidates)
    container, *ancestors = path[
        path.index(_whole(path, candidates, prose_nodes - title_containers)) :
    ]
    boundary = next(
        (
            node
            for node in (container, *ancestors)
            if node in title_containers or node.tag in LANDMARKS
        ),
        body,
    )
    for node in find_nodes_outside(nodes, [boundary]):
        confidence[node] = min(confidence[node], NAMED)

    _, density, sums = Densities.of(nodes, confidence)
    threshold = min(density[node] for node in path)
    dense_nodes = {node for node in nodes if density[node] >= threshold}
    competing_nodes = with_ancestors(
        node
        for node in nodes
        if sums[node] >= _COMPETING_CONTENT_RATIO * sums[content_root]
    )
    related_nodes = prose_nodes | _find_sibling_sections(
        candidates, [container, *ancestors], dense_nodes.intersection(candidates), menus
    )
    if boundary.chars < body.chars:
        related_nodes |= with_ancestors(filter_by_tag(candidates, "h1"))
    if boundary is not container and (
        boundary.chars < body.chars or boundary.tag in LANDMARKS
    ):
        related_nodes |= _find_prose_containers(candidates, menus)

    ancestor_set = set(ancestors)
    selected = {container}
    for node in nodes:
        is_path_sibling = node.parent in ancestor_set and node not in ancestor_set
        in_content = node.parent in selected or (
            is_path_sibling and node in related_nodes
        )
        if in_content or (is_path_sibling and node in dense_nodes):
            if node in competing_nodes or confidence[node] >= (
                HINTED if in_content else 1
            ):
                selected.add(node)
    return selected | _leading_title(nodes, selected).intersection(candidates)


def _leading_title(nodes: list[Node], selected: set[Node]) -> set[Node]:
    """Return the text runs of an `h1` that immediately precedes an article with no title.

    An `h1` at the very start of the page and outside `main` is treated as the site name and skipped.
    """
    runs = filter_by_tag(nodes, "")
    start = next((i for i, run in enumerate(runs) if run in selected), 0)
    if (
        not start
        or runs[start].parent.tag in HEADINGS
        or runs[start - 1].parent.tag != "h1"
    ):
        return set()
    title = runs[start - 1].parent
    is_site_name = title is runs[0].parent and not filter_by_tag(
        with_ancestors([title]), "main"
    )
    return set() if is_site_name else set(title.children)


def _whole(path: list[Node], nodes: list[Node], prose_nodes: set[Node]) -> Node:
    """Return the `article`, or else the list or table in `prose_nodes`, enclosing the content root.

    Fall back to the content root itself. Lists and tables that contain paragraphs are excluded
    because they may be used for page layout.
    """
    without_paragraphs = prose_nodes - with_ancestors(filter_by_tag(nodes, "p"))
    listings = [
        node for node in path if node.tag in _LISTINGS and node in without_paragraphs
    ]
    return (filter_by_tag(path, "article") or listings[-1:] or path)[0]


def _find_prose_nodes(nodes: list[Node]) -> set[Node]:
    """Find headings, prose elements, and lists or tables that have a sibling paragraph.

    Direct children of the body are excluded unless they are headings.
    """
    paragraph_parents = {paragraph.parent for paragraph in filter_by_tag(nodes, "p")}
    nested = [node for node in nodes if node.parent is not nodes[0]]
    headings = {node for node in nodes if node.tag in HEADINGS}
    listings = {
        node
        for node in nested
        if node.tag in _LISTINGS and node.parent in paragraph_parents
    }
    return headings | listings | {node for node in nested if node.tag in PROSE_TAGS}


def _find_prose_containers(nodes: list[Node], menus: set[Node]) -> set[Node]:
    """Find elements with no menu whose text is entirely in headings, paragraphs and captions."""
    runs = filter_by_tag(nodes, "")
    non_prose_runs = [
        run
        for run in runs
        if run.parent.tag not in PROSE_TAGS and run.parent.tag != "figcaption"
    ]
    return with_ancestors(runs) - with_ancestors([*non_prose_runs, *menus])


def _find_sibling_sections(
    nodes: list[Node], path: list[Node], dense_nodes: set[Node], menus: set[Node]
) -> set[Node]:
    """Find siblings of nodes on `path` that have the same tag and classes.

    Each must contain a dense paragraph, a list or a table, and no menu.
    """
    signatures = {(node.parent, node.tag, node.classes) for node in path[:-2]}
    sections = {paragraph.parent for paragraph in filter_by_tag(dense_nodes, "p")}
    sections |= {node.parent for node in nodes if node.tag in _LISTINGS}
    sidebars = with_ancestors(menu for menu in menus if menu.links >= MIN_MENU_LINKS)
    return {
        node
        for node in sections - sidebars
        if (node.parent, node.tag, node.classes) in signatures
    }


def _composite_density(
    node: Node, link_chars: float, links: float, page_link_ratio: float, weight: float
) -> float:
    """Compute the paper's composite text density, multiplied by `weight`.

    `page_link_ratio` is the fraction of the body's text that is link text. Character counts use
    add-one smoothing, and tag and link counts are clamped to at least 1.
    """
    if not node.chars:
        return 0.0
    chars, link_chars, plain_chars = (
        node.chars + 1,
        link_chars + 1,
        node.chars - link_chars + 1,
    )
    tags, links = max(node.tags, 1), max(links, 1)
    link_penalty = chars / plain_chars * link_chars + page_link_ratio * chars
    inverse_link_ratio = chars / link_chars * tags / links
    return (
        weight
        * chars
        / tags
        * math.log(inverse_link_ratio, math.log(link_penalty + math.e))
    )


def _path_to_body(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
