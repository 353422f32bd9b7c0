"""Check text densities, density sums and subtree selection against brute force on random pages."""

import math
import random
from dataclasses import dataclass, field

import pytest

from clusterframe.llm import extraction
from clusterframe.llm.dom import parse_page
from clusterframe.llm.extraction import Densities, find_content_root, main_text
from clusterframe.llm.furniture import score_nodes
from tests.llm.corpora import random_text

WEIGHT_BY_NAME = {"": 1, "share-price": 0.3, "sidebar": 0.01}
SEEDS = range(60)


@dataclass(eq=False)
class Box:
    """A synthetic DOM node: an element, or a sentence with an optional leading link."""

    name: str = ""
    children: list["Box"] = field(default_factory=list)
    link: str = ""
    rest: str = ""

    def walk(self, *ancestors):
        """Yield `(box, *ancestors)` for each box in the subtree, in document order."""
        yield self, *ancestors
        for child in self.children:
            yield from child.walk(self, *ancestors)

    def total(self, metric):
        return sum(metric(box) for box, *_ in self.walk())

    def chars(self):
        return self.total(lambda box: len(box.link + box.rest))

    def trusted_chars(self):
        return len(self.rest) + sum(
            WEIGHT_BY_NAME[child.name] * child.trusted_chars()
            for child in self.children
        )

    def trusted_tags(self):
        elements = (child for child in self.children if not child.rest)
        return sum(
            WEIGHT_BY_NAME[child.name] * (1 + child.trusted_tags())
            for child in elements
        )

    def html(self, tag="div"):
        if self.rest:
            return f'<a href="/">{self.link}</a>' * bool(self.link) + self.rest
        return f'<{tag} class="{self.name}">{"".join(map(Box.html, self.children))}</{tag}>'


def random_box(rng, depth):
    name = rng.choices(list(WEIGHT_BY_NAME), [8, 1, 1])[0]
    if depth and rng.random() < 0.7:
        return Box(
            name, [random_box(rng, depth - 1) for _ in range(rng.randrange(2, 5))]
        )
    num_words = rng.randrange(12, 80)
    link = random_text(rng.choice([0, 0, 2, num_words]), rng.random())
    return Box(name, [Box(link=link, rest=random_text(num_words, rng.random()) + ".")])


def random_page(seed):
    rng = random.Random(seed)
    return Box("", [random_box(rng, 2) for _ in range(4)])


def brute_force(body):
    """Return each box's density and density sum, the content root's index, and the main text."""
    paths = {path[0]: path for path in body.walk()}

    def density(box):
        chars = box.chars() + 1
        non_link_chars = box.trusted_chars() + 1
        link_chars = chars - non_link_chars + 1
        tags = box.total(
            lambda node: bool(node.link) or (node is not box and not node.rest)
        )
        tags, links = max(tags, 1), max(tags - box.trusted_tags(), 1)
        page_link_ratio = 1 - body.trusted_chars() / body.chars()
        base = math.log(
            chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
        )
        weight = math.prod(WEIGHT_BY_NAME[node.name] for node in paths[box])
        return weight * chars / tags * math.log(chars / link_chars * tags / links, base)

    def density_sum(box):
        return sum(map(density, box.children))

    metrics = [(density(box), density_sum(box)) for box in paths]
    content_root = max(paths, key=density_sum)
    for box in paths[content_root]:
        box.name = ""
    threshold = min(map(density, paths[content_root]))

    def should_keep(box):
        if box in paths[content_root]:
            return True
        is_path_sibling = paths[box][1] in paths[content_root][1:]
        has_dense_subtree = (
            max(density_sum(node) for node, *_ in box.walk())
            >= density_sum(content_root) / 4
        )
        if is_path_sibling:
            return density(box) >= threshold and (has_dense_subtree or not box.name)
        return has_dense_subtree or box.name != "sidebar"

    blocks = [
        box.link + box.rest
        for box in paths
        if box.rest and all(map(should_keep, paths[box]))
    ]
    return metrics, list(paths).index(content_root), "\n".join(blocks)


@pytest.fixture(scope="module")
def pages():
    return [
        (random_page(seed).html("body"), *brute_force(random_page(seed)))
        for seed in SEEDS
    ]


def test_densities_sums_content_root_and_text_match_brute_force(pages):
    for html, expected_metrics, root_index, text in pages:
        nodes = parse_page(html)
        weights, _ = score_nodes(nodes)
        densities = Densities.of(nodes, weights)
        actual_metrics = [
            (densities.density[node], densities.sums[node]) for node in nodes
        ]
        assert actual_metrics == [pytest.approx(pair) for pair in expected_metrics]
        assert find_content_root(nodes, densities) is nodes[root_index]
        assert main_text(html) == text


@pytest.mark.parametrize(
    "stand_in",
    [
        lambda node, link_chars, links, page_share, weight: 1.0,
        lambda node, link_chars, links, page_share, weight: weight,
        lambda node, link_chars, links, page_share, weight: weight * node.chars,
    ],
    ids=["a constant", "the names alone", "a character count"],
)
def test_simpler_density_metrics_change_output_for_most_pages(
    pages, monkeypatch, stand_in
):
    monkeypatch.setattr(extraction, "_composite_density", stand_in)
    assert sum(main_text(html) != text for html, *_, text in pages) > len(pages) / 2
