"""Boilerplate detection for web pages: menus, forms, notices, ads, footers and comments.

Most pages identify boilerplate through tags, roles or names, which `dom` records. Where names are
generated or missing, structure and position are used instead. These signals are combined into one
confidence score per node, which scales the density of the node and its descendants. This module
does not remove any nodes.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

from clusterframe.llm.dom import (
    DECLARED,
    HEADINGS,
    HINTED,
    LANDMARKS,
    NAMED,
    SENTENCE_ENDS,
    Node,
    with_ancestors,
    filter_by_tag,
)

NodeConfidence = dict[Node, float]

# Text runs (empty tag) and the elements that contain one.
PROSE_TAGS = HEADINGS | {"", "blockquote", "p", "pre"}

# Any other element is a menu if it reaches this link count and link density and has no sentence.
MIN_MENU_LINKS = 3
_MENU_LINK_DENSITY = 0.7
_SENTENCE_CHARS = 60

# Generic containers with no semantics of their own.
_CONTAINER_TAGS = {"center", "div", "section"}

# The text around the title is treated as the article if it makes up this fraction of trusted text.
_TITLED_TEXT_FRACTION = 0.125

# Maximum words in a site name, and maximum characters in the name plus its tagline.
_NAME_WORDS, _MASTHEAD_CHARS = 3, 120

# Prefixes of ads (in English, German, French and Spanish) and of copyright lines.
_NOTICE_LABEL = re.compile(
    r"(Advertisement|Sponsored|Anzeige|Werbung|Publicité|Publicidad)($| ?[:|·–-] | [A-Z])"
    r"|©|Copyright (©|\(c\)|(?P<bare_year>\d{4}))"
)

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"\d* ?(reader )?(comments|replies|responses|kommentare|commentaires|comentarios)[ (\d):]*",
    re.IGNORECASE,
)

# Tags used for a user post and for its byline, which contains a link or a date.
_POST_TAGS = _CONTAINER_TAGS | {"article", "li"}
_BYLINE_TAGS = {"", "div", "footer", "header", "p"}
_DATE = re.compile(r"\d\W+\w")


def score_nodes(nodes: list[Node]) -> tuple[NodeConfidence, set[Node]]:
    """Return each node's own confidence, excluding its ancestors', and the set of menu nodes."""
    confidence, title_ancestors, landmark_ancestors = _score_markup(nodes)

    def cap_confidence(targets: Iterable[Node], level: float) -> None:
        for node in targets:
            confidence[node] = min(confidence[node], level)

    passage_counts = Counter(
        run for run in filter_by_tag(nodes, "") if run.plain_chars >= _SENTENCE_CHARS
    )
    for node in reversed(nodes[1:]):
        passage_counts[node.parent] += passage_counts[node]
    for notice, level in _find_notices(nodes):
        if notice not in title_ancestors and notice not in landmark_ancestors:
            # A single signal is weak evidence against a container with several passages.
            cap_confidence([notice], level if passage_counts[notice] <= 1 else HINTED)
    cap_confidence({*_find_mastheads(nodes)} - landmark_ancestors, NAMED)
    cap_confidence(
        {*_find_threads(filter_by_confidence(nodes, confidence), passage_counts)}
        - title_ancestors
        - landmark_ancestors,
        DECLARED,
    )
    menus = _find_menus(nodes, link_counts(nodes, confidence)[0], title_ancestors)
    cap_confidence(menus, DECLARED)
    for node in find_nodes_outside(
        nodes, _find_article_containers(filter_by_confidence(nodes, confidence))
    ):
        confidence[node] *= NAMED
    return confidence, menus


def find_nodes_outside(nodes: list[Node], containers: list[Node]) -> list[Node]:
    """Return the outermost nodes that are neither inside nor ancestors of any of `containers`.

    The result is empty if `containers` is empty.
    """
    enclosing = with_ancestors(containers)
    containers = set(containers)
    wrappers = {None}
    for node in nodes:
        if node in enclosing and node.parent in wrappers and node not in containers:
            wrappers.add(node)
    return [
        node for node in nodes[1:] if node.parent in wrappers and node not in enclosing
    ]


def filter_by_confidence(nodes: list[Node], confidence: NodeConfidence) -> list[Node]:
    """Filter out nodes with confidence below `HINTED` and their descendants, keeping the root."""
    trusted = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in trusted and confidence[node] >= HINTED:
            trusted[node] = None
    return list(trusted)


def link_counts(
    nodes: list[Node], confidence: NodeConfidence
) -> tuple[dict[Node, float], dict[Node, float]]:
    """Return the link character count and link count of each node.

    A child's non-link content counts towards its parent's links with weight `1 - confidence`.
    """
    chars = {node: node.link_chars if node.text else 0 for node in nodes}
    links = {node: node.links if node.text else 0 for node in nodes}
    for node in reversed(nodes[1:]):
        num_tags = node.tags + bool(node.tag)
        chars[node.parent] += node.chars - confidence[node] * (node.chars - chars[node])
        links[node.parent] += num_tags - confidence[node] * (num_tags - links[node])
    return chars, links


def _score_markup(nodes: list[Node]) -> tuple[NodeConfidence, set[Node], set[Node]]:
    """Return markup-based confidence, the title's ancestors and the landmarks' ancestors.

    An element's name is ignored if it contains a landmark, or the title and half the page's text.
    """
    body = nodes[0]
    comments = set(_find_comment_sections(nodes))
    headers = {
        node
        for node in with_ancestors(filter_by_tag(nodes, "h1")[-1:])
        if _is_content_header(node, body)
    }
    subtitles = [
        node
        for node in filter_by_tag(nodes, "h2")
        if comments.isdisjoint([node, node.parent])
    ]
    # If every h1 has low confidence, they name the site rather than the article; fall back to h2.
    for titles in (filter_by_tag(nodes, "h1"), subtitles[:1]):
        title_ancestors = with_ancestors(titles)
        landmark_ancestors = headers | with_ancestors(filter_by_tag(nodes, "main"))
        landmark_ancestors |= (
            with_ancestors(filter_by_tag(nodes, "article")) & title_ancestors
        )
        exempt = (
            landmark_ancestors
            | {node for node in title_ancestors if 2 * node.chars >= body.chars}
            | {body}
        )
        confidence = {node: node.tag_trust for node in nodes}
        for node in confidence.keys() - exempt:
            confidence[node] *= NAMED if node in comments else node.name_trust
        if not title_ancestors.isdisjoint(
            filter_by_tag(filter_by_confidence(nodes, confidence), "h1")
        ):
            break
    return confidence, title_ancestors, landmark_ancestors


def _find_menus(
    nodes: list[Node], link_chars: dict[Node, float], title_ancestors: set[Node]
) -> set[Node]:
    """Find link-heavy elements without prose, and containers of links with an optional heading."""
    with_prose = with_ancestors(
        node
        for node in filter_by_tag(nodes, "")
        if node.link_chars < _MENU_LINK_DENSITY * node.chars
        and (node.parent.tag == "p" or node.chars >= _SENTENCE_CHARS)
    )

    def is_titled_link_list(container: Node) -> bool:
        first, *rest = _children_with_text(container)
        are_links = (
            link_chars[child] >= _MENU_LINK_DENSITY * child.chars for child in rest
        )
        return first.tag in HEADINGS and bool(rest) and all(are_links)

    def is_menu(node: Node) -> bool:
        if (
            node.tag in _CONTAINER_TAGS
            and node not in title_ancestors
            and is_titled_link_list(node)
        ):
            return True
        if node.links < MIN_MENU_LINKS:
            return (
                node.tag in _CONTAINER_TAGS
                and not node.plain_chars
                and node not in title_ancestors
            )
        return (
            node.tag not in PROSE_TAGS | LANDMARKS
            and link_chars[node] >= _MENU_LINK_DENSITY * node.chars
        )

    return {
        node
        for node in nodes[1:]
        if node.links and node not in with_prose and is_menu(node)
    }


def _find_article_containers(trusted: list[Node]) -> list[Node]:
    """Find the likely article containers, using landmarks or else the text around the title."""
    titles = filter_by_tag(trusted, "h1")
    runs = filter_by_tag(trusted, "")
    landmarks = filter_by_tag(with_ancestors(titles), "article") or filter_by_tag(
        with_ancestors(runs), "main"
    )
    if landmarks:
        return landmarks
    if not titles:
        # An article without a title qualifies only if it contains all the trusted text.
        return filter_by_tag(
            with_ancestors(runs[:1]) & with_ancestors(runs[-1:]), "article"
        )
    char_counts = Counter(
        {run: run.plain_chars for run in runs if run.parent.tag not in HEADINGS}
    )
    for node in reversed(trusted[1:]):
        char_counts[node.parent] += char_counts[node]
    container = titles[0].parent
    while char_counts[container] < _TITLED_TEXT_FRACTION * char_counts[trusted[0]]:
        container = container.parent
    return [container]


def _children_with_text(node: Node) -> list[Node]:
    """Return the children that contain visible text."""
    return [child for child in node.children if child.chars]


def _is_content_header(header: Node, body: Node) -> bool:
    """Return whether an element named like boilerplate is actually a content header.

    It must be in a subsection of the page, contain no menu and directly precede a paragraph.
    """
    is_candidate = header.name_trust < 1 and header.parent.chars < body.chars
    if not is_candidate or header.links >= MIN_MENU_LINKS:
        return False
    next_node = dict(pairwise(_children_with_text(header.parent))).get(header, header)
    while (
        next_node.tag in _CONTAINER_TAGS
        and next_node.tag_trust == next_node.name_trust == 1
    ):
        next_node = _children_with_text(next_node)[0]
    return next_node.tag == "p"


def _find_comment_sections(nodes: list[Node]) -> Iterator[Node]:
    """Yield elements that start with a comments heading, or the heading and the posts after it."""
    runs = (run for run in filter_by_tag(nodes, "") if run.parent.tag in HEADINGS)
    headings = {run.parent for run in runs if _COMMENTS_HEADING.fullmatch(run.text)}
    for parent in {heading.parent for heading in headings}:
        children = _children_with_text(parent)
        in_thread = False
        if children[0] in headings:
            yield parent
        for child, next_sibling in pairwise(children):
            in_thread = (
                in_thread or child in headings
            ) and next_sibling.tag in _POST_TAGS | {"ol"}
            if in_thread:
                yield from (child, next_sibling)


def _find_notices(nodes: list[Node]) -> Iterator[tuple[Node, float]]:
    """Boxes with a control, an advert's label, a copyright line or a closing prompt; their trust.

    A box with most of its parent's text may be a short article, and one with code or a table a
    listing. Prose may begin with "Copyright" and a year too, so that is only a hint.
    """
    listings = with_ancestors(
        filter_by_tag(nodes, "pre") + filter_by_tag(nodes, "table")
    )
    signals = {}

    def record_signal(node: Node, level: float) -> None:
        signals[node] = min(level, signals.get(node, 1))

    for node in reversed(nodes[1:]):
        parent = node.parent
        if node.text:
            if label := _NOTICE_LABEL.match(node.text):
                record_signal(parent, HINTED if label["bare_year"] else NAMED)
            if (
                node.prompts
                and parent.tag in _CONTAINER_TAGS
                and node.chars == parent.chars
            ):
                record_signal(parent, NAMED)
        elif (node.prompts or node in signals) and node not in listings:
            level = NAMED if node.prompts else signals[node]
            is_wrapped = (
                node.plain_chars == parent.plain_chars and parent.tag in _CONTAINER_TAGS
            )
            if is_wrapped or not node.plain_chars:
                if node.tag == "form" or node.tag_trust * node.name_trust >= HINTED:
                    record_signal(parent, level)
            elif node.tag in _CONTAINER_TAGS and 2 * node.plain_chars < parent.chars:
                yield node, level


def _find_mastheads(nodes: list[Node]) -> Iterator[Node]:
    """Yield the top-level container just before the first menu if it holds a short site name."""
    outermost = nodes[0]
    while len(children := _children_with_text(outermost)) == 1:
        outermost = children[0]
    if outermost.tag in LANDMARKS or any(child.tag in PROSE_TAGS for child in children):
        return
    for container, next_sibling in pairwise(children):
        if next_sibling.links >= MIN_MENU_LINKS and not next_sibling.plain_chars:
            name_node = container
            while name_node.tag:
                name_node = _children_with_text(name_node)[0]
            if (
                container.chars <= _MASTHEAD_CHARS
                and len(name_node.text.split()) <= _NAME_WORDS
            ):
                yield container
            return


def _find_threads(nodes: list[Node], passage_counts: Counter[Node]) -> Iterator[Node]:
    """Yield similarly structured posts or teasers after the main text, with their headings."""
    prose = [
        run for run in filter_by_tag(nodes, "") if run.plain_chars >= _SENTENCE_CHARS
    ]
    prose = [run for run in prose if run.parent.tag not in HEADINGS]
    content_nodes = {run.parent.parent for run in prose if run.parent.tag == "p"}
    content_nodes |= {title.parent for title in filter_by_tag(nodes, "h1")} | set(
        filter_by_tag(nodes, "article")
    )
    content_nodes.discard(nodes[0])

    with_byline = with_ancestors(filter(_is_byline, filter_by_tag(nodes, "")))
    threads = defaultdict(list)
    for node in nodes[1:]:
        if node.parent in content_nodes:
            content_nodes.add(node)
        # Within the content, only nested articles count as posts, which is how HTML marks comments.
        is_nested = node.parent in content_nodes
        is_post = (
            node.tag == "article"
            if is_nested
            else _is_post(node, with_byline, passage_counts[node])
        )
        if is_post and len(node.children) > 1:
            first, second = node.children[:2]
            threads[node.parent, node.tag, node.classes, first.tag, second.tag].append(
                node
            )

    # A thread that contains the page's first prose is the main content, as in a forum.
    lead_nodes = with_ancestors(prose[:1] or nodes)
    repeated = (
        posts
        for posts in threads.values()
        if len(posts) > 1 and lead_nodes.isdisjoint(posts)
    )
    post_chars = Counter(
        {post: post.plain_chars for posts in repeated for post in posts}
    )
    for node in reversed(nodes[1:]):
        if post_chars[node] and node.plain_chars - post_chars[node] < _SENTENCE_CHARS:
            post_chars[node.parent] += node.plain_chars
            yield node


def _is_post(node: Node, with_byline: set[Node], num_passages: int) -> bool:
    """Return whether `node` starts or ends with a byline or is a summary under a linked heading."""
    if node.tag not in _POST_TAGS or not node.children:
        return False
    first, last = node.children[0], node.children[-1]
    if first.tag in HEADINGS:
        return not first.plain_chars and num_passages <= 1
    bylines = with_byline.intersection([first, last])
    return any(
        byline.tag in _BYLINE_TAGS and byline.chars < _SENTENCE_CHARS
        for byline in bylines
    )


def _is_byline(run: Node) -> bool:
    if run.chars >= _SENTENCE_CHARS or run.parent.tag in HEADINGS:
        return False
    return not run.text.endswith(SENTENCE_ENDS) and bool(
        run.links or _DATE.search(run.text)
    )
