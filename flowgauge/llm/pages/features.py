"""Compute a feature vector for each DOM node, vectorized over a batch of pages.

No feature depends on the words in the text, so the model is language-independent.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from flowgauge.llm.pages.dom import Page

# HTML tags grouped by their role on a page.
TAG_GROUPS = {
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl menu",
    "item": "li dd dt",
    "table": "table tr td th caption",
    "figure": "figure figcaption",
    "division": "div section center",
    "article": "article",
    "main": "main",
    "header": "header",
    "aside": "nav aside footer dialog address",
    "form": "form fieldset search",
}

# Common keywords in class, id and role attributes, grouped by page component.
NAME_GROUPS = {
    "content": "article articlebody body content entry main post prose story text",
    "banner": "banner brand header logo masthead topbar top head",
    "menu": "breadcrumb crumb menu nav navbar navigation pager pagination skip tab toc toolbar",
    "margin": "aside bottom colophon complementary contentinfo copyright foot footer legal rail "
    "side sidebar widget",
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad adsbygoogle advert advertisement advertising promo promotion sponsor sponsored",
    "prompt": "cta form login newsletter search share sharing signup social subscribe",
    "comment": "comment commentlist discussion disqus feedback reaction replies reply respond "
    "response thread",
    "related": "more popular recent recommended related tag teaser trending",
    "byline": "author bio byline date meta",
}

FEATURE_GROUPS = [*(f"<{name}>" for name in TAG_GROUPS), *NAME_GROUPS]

# Indices of the groups that indicate main text and boilerplate, respectively.
CONTENT_GROUP_INDICES = [
    FEATURE_GROUPS.index(name) for name in ("<article>", "<main>", "content")
]
BOILERPLATE_GROUP_INDICES = [
    i
    for i in range(FEATURE_GROUPS.index("<header>"), len(FEATURE_GROUPS))
    if i not in CONTENT_GROUP_INDICES
]

# Weight applied to prose once for each enclosing element in a boilerplate group.
DISCOUNT = 0.05

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Forest:
    """The concatenated nodes of several pages, with vectorized tree aggregations."""

    def __init__(self, pages: Sequence[Page]) -> None:
        self.nodes = [node for page in pages for node in page.nodes]
        sizes = [len(page.nodes) for page in pages]
        self.number = np.arange(len(self.nodes))
        self.root = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
        self.parent = np.maximum(self.column("parent"), 0) + self.root
        self.end = self.column("end") + self.root
        self.groups = np.array(
            [_encode_groups(node.tag, node.names) for node in self.nodes]
        )

    def column(self, name: str) -> np.ndarray:
        """Return the named attribute of every node as an array."""
        return np.array([getattr(node, name) for node in self.nodes])

    def is_in(self, group: str) -> np.ndarray:
        """Return a mask of the nodes whose tag or attribute keywords match ``group``."""
        return self.groups[:, FEATURE_GROUPS.index(group)]

    def subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate(([0], np.cumsum(values)))
        return prefix_sums[self.end] - prefix_sums[self.number]

    def lineage(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums_by_end = np.bincount(self.end, values, len(self.number) + 1)[:-1]
        return np.cumsum(values - sums_by_end)

    def children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(
            self.parent, values * (self.number != self.root), len(self.number)
        )

    def greatest(self, values: np.ndarray, group_keys: np.ndarray) -> np.ndarray:
        """Return, for each node, the maximum value among nodes with the same group key."""
        group_max = np.zeros(len(self.number))
        np.maximum.at(group_max, group_keys, values.astype(float))
        return group_max[group_keys]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self in ``mask``, or else its root."""
        ancestors = np.where(mask, self.number, self.parent)
        while (ancestors != ancestors[ancestors]).any():
            ancestors = ancestors[ancestors]
        return ancestors


def build_node_features(forest: Forest) -> np.ndarray:
    """Build one row per node of attribute-token, subtree-density, position and sibling features."""
    parent = forest.parent
    root = forest.root
    ones = np.ones(len(forest.number))
    direct_chars = forest.column("chars")
    chars = forest.subtree(direct_chars)
    text_fraction = _safe_divide(chars, chars[root])
    link_density = _safe_divide(forest.subtree(forest.column("link_chars")), chars)
    n_nodes = forest.end - forest.number
    n_text_nodes = forest.subtree(direct_chars > 0)
    n_controls = forest.subtree(forest.column("controls"))
    density_features = [
        direct_chars,
        chars,
        text_fraction,
        link_density,
        n_nodes,
        n_controls,
        _safe_divide(chars, n_text_nodes),
        _safe_divide(chars, n_nodes + forest.subtree(forest.column("inline_tags"))),
        _safe_divide(forest.subtree(forest.column("stops")), chars),
    ]

    # The main text is usually the largest group of sibling prose blocks, ignoring wrappers.
    has_boilerplate_hint = forest.groups[:, BOILERPLATE_GROUP_INDICES].any(axis=1)
    prose_score = np.maximum(
        direct_chars - forest.column("link_chars"), 0
    ) * DISCOUNT ** forest.lineage(has_boilerplate_hint)
    is_container = (n_text_nodes > 1) | (direct_chars > 0) & ~forest.is_in(
        "<paragraph>"
    ) & (n_nodes > 1)
    container_score = np.bincount(
        forest.nearest(is_container), prose_score, len(direct_chars)
    )
    relative_score = _safe_divide(
        container_score, forest.greatest(container_score, root)
    )
    has_top_container = forest.subtree(relative_score == 1) > 0
    has_title = forest.subtree(forest.is_in("<title>")) > 0
    # An element that only wraps another adds no depth.
    depth = forest.lineage(chars < chars[parent])
    has_title_and_text = has_title & (n_text_nodes > 1)
    is_title_scope = has_title_and_text & (forest.children(has_title_and_text) == 0)
    text_node_cumsum = np.cumsum(direct_chars > 0)
    title_cumsum = np.cumsum(forest.is_in("<title>"))
    position_features = [
        depth,
        relative_score,
        relative_score[parent],
        relative_score[parent][parent],
        forest.children(forest.is_in("<title>")),
        forest.children(forest.is_in("<title>"))[parent],
        has_top_container,
        has_title,
        forest.lineage(relative_score == 1),
        depth - depth[forest.nearest(has_top_container)],
        depth - depth[forest.nearest(has_title)],
        link_density[forest.nearest(has_top_container)],
        text_fraction[forest.nearest(has_top_container)],
        forest.lineage(is_title_scope),
        forest.greatest(is_title_scope * forest.subtree(prose_score), root),
        forest.greatest(is_title_scope & forest.is_in("<article>"), root),
        _cap_counts(text_node_cumsum - text_node_cumsum[root]),
        _cap_counts(text_node_cumsum[forest.end[root] - 1] - text_node_cumsum),
        title_cumsum - title_cumsum[root],
        title_cumsum[forest.end[root] - 1] - title_cumsum,
    ]

    n_siblings = forest.children(ones)[parent]
    sibling_features = [
        _cap_counts(n_siblings),
        _safe_divide(forest.children(forest.is_in("<paragraph>"))[parent], n_siblings),
        _cap_counts(forest.number - parent),
        _cap_counts(forest.end[parent] - forest.end),
        _safe_divide(chars, chars[parent]),
        _safe_divide(chars, forest.greatest(chars * (forest.number != root), parent)),
        _safe_divide(chars[parent], n_siblings),
        link_density[parent],
        text_fraction[parent],
        n_controls[parent],
    ]

    # A page-level wrapper may have a class like "has-sidebar", so also check what it contains.
    content_ancestor = forest.nearest(
        forest.groups[:, CONTENT_GROUP_INDICES].any(axis=1)
    )
    boilerplate_ancestor = forest.nearest(has_boilerplate_hint)
    is_separate_section = ~(has_top_container & has_title) & (text_fraction < 1)
    token_features = [
        *forest.groups.T,
        *(
            forest.lineage(flags)
            for flags in forest.groups.T[: BOILERPLATE_GROUP_INDICES[0]]
        ),
        *(
            forest.lineage(flags & is_separate_section)
            for flags in forest.groups.T[BOILERPLATE_GROUP_INDICES]
        ),
        forest.lineage(has_boilerplate_hint & is_separate_section),
        forest.lineage(has_boilerplate_hint & ~has_title & (text_fraction < 1)),
        forest.subtree(has_boilerplate_hint),
        _safe_divide(forest.children(has_boilerplate_hint)[parent], n_siblings),
        np.sign(content_ancestor - boilerplate_ancestor),
        text_fraction[content_ancestor],
        depth - depth[content_ancestor],
        _safe_divide(forest.subtree(prose_score), forest.subtree(prose_score)[root]),
        text_fraction[boilerplate_ancestor],
        has_title[content_ancestor] & (content_ancestor != root),
        has_top_container[content_ancestor] & (content_ancestor != root),
    ]
    return np.column_stack(
        [*token_features, *density_features, *position_features, *sibling_features]
    ).astype(np.float32)


def _cap_counts(counts: np.ndarray) -> np.ndarray:
    """Cap counts so that mid-page nodes have similar features regardless of page length."""
    return np.minimum(counts, 6)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)


@lru_cache(maxsize=50_000)
def _encode_groups(tag: str, names: str) -> np.ndarray:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    words |= {word.removesuffix("s") for word in words}
    tag_flags = [tag in tags.split() for tags in TAG_GROUPS.values()]
    name_flags = [
        not words.isdisjoint(keywords.split()) for keywords in NAME_GROUPS.values()
    ]
    return np.array(tag_flags + name_flags)
