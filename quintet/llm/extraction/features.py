"""Compute features for each DOM node from its tag, attributes, subtree text and position in the tree."""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np

from quintet.llm.arrays import lengths_to_offsets, run_start_mask, ragged_indices
from quintet.llm.extraction.dom import Dom

# Keywords commonly used in class, id and role attributes to identify page sections.
NAME_GROUPS = {
    "content": "article articlebody blog body content entry main post prose story text",
    "heading": "head header masthead top",
    "navigation": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination tags topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget widgets",
    "advert": "ad adbox ads adsbygoogle adsense adslot adunit adv advert banner promo sponsor",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "comments": "comment cmt discussion disqus feedback replies reply respond responses",
    "appeal": "follow form login newsletter search share sharing signup social subscribe subscription",
}
# Keywords that also match as substrings, as in "sitefooter" or "commentlist".
BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|banner|comment(?!ary)|cookie|footer|menu|^nav|nav$|promo|related|sidebar|sponsor|widget"
)
# Semantic HTML tags equivalent to the keyword groups.
TAG_GROUPS = {
    "content": "article main",
    "heading": "header",
    "navigation": "menu nav",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "appeal": "fieldset form",
}
TAG_KINDS = (
    "",
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "dd dl dt li ol ul",
    "table tbody td th thead tr",
    "blockquote pre",
    "article",
)

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
WORD_TO_GROUP = {
    word: n for n, words in enumerate(NAME_GROUPS.values()) for word in words.split()
}
TAG_TO_GROUP = {
    tag: list(NAME_GROUPS).index(group)
    for group, tags in TAG_GROUPS.items()
    for tag in tags.split()
}
TAG_TO_KIND = {tag: n for n, tags in enumerate(TAG_KINDS) for tag in tags.split(" ")}


class DomForest:
    """The concatenated nodes of several pages. Node i's subtree is ``i:ends[i]``, and each root is its own parent."""

    def __init__(self, doms: Sequence[Dom]):
        def concat_field(field: str) -> list:
            return list(chain.from_iterable(getattr(dom, field) for dom in doms))

        sizes = np.array([len(dom.tags) for dom in doms])
        self.bounds, (self.page, _) = lengths_to_offsets(sizes), ragged_indices(sizes)
        self.roots, self.nodes = self.bounds[self.page], np.arange(len(self.page))
        self.parents = self.roots + np.maximum(concat_field("parents"), 0)
        self.tags = concat_field("tags")
        self.names = concat_field("names")
        self.texts = concat_field("texts")
        self.link_chars = np.array(concat_field("link_chars"))
        ends = (self.nodes + 1).tolist()
        for node, parent in reversed(list(enumerate(self.parents.tolist()))):
            ends[parent] = max(ends[parent], ends[node])
        self.ends = np.array(ends)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node in its page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots]

    def best(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the argmax of ``values`` within its page. Ties resolve to the first node."""
        page_max = np.maximum.reduceat(values, self.bounds[:-1])[self.page]
        return np.minimum.reduceat(
            np.where(values == page_max, self.nodes, len(values)), self.bounds[:-1]
        )[self.page]

    def holds(self, targets: np.ndarray) -> np.ndarray:
        """Return whether each node's subtree contains the corresponding node in ``targets``."""
        return (self.nodes <= targets) & (targets < self.ends)


def node_features(forest: DomForest) -> np.ndarray:
    """Build a feature matrix with one row per node."""
    kinds = np.array([TAG_TO_KIND.get(tag, -1) for tag in forest.tags])
    own_chars = np.array([len(text) for text in forest.texts])
    is_text = kinds == TAG_TO_KIND[""]
    n_chars = forest.below(own_chars)
    n_blocks = forest.below(is_text)
    link_density = _safe_ratio(forest.below(forest.link_chars), n_chars)
    n_sentence_blocks = forest.below(
        np.array([text.endswith((".", "!", "?", "。")) for text in forest.texts])
    )
    group_masks = _name_group_masks(forest, kinds, own_chars)
    in_group = {group: forest.above(mask) > 0 for group, mask in group_masks.items()}
    in_site_header = in_group["heading"] & ~in_group["content"]
    in_boilerplate = np.any(
        [in_group[group] for group in group_masks.keys() - {"content", "heading"}],
        axis=0,
    )
    prose_chars = np.where(in_boilerplate, 0, own_chars - forest.link_chars)
    prose_ratio = _safe_ratio(
        forest.below(prose_chars), forest.below(prose_chars)[forest.roots]
    )
    element = np.where(is_text, forest.parents, forest.nodes)
    depth = forest.above(np.ones(len(kinds)))

    density_features = [
        n_chars,
        n_blocks,
        _safe_ratio(n_chars, n_blocks),
        n_chars / (forest.ends - forest.nodes),
        link_density,
    ]
    density_features += [
        _safe_ratio(n_sentence_blocks, n_blocks),
        _safe_ratio(forest.below(prose_chars), n_chars),
        prose_ratio,
    ]
    name_features = [
        *group_masks.values(),
        *in_group.values(),
        in_boilerplate,
        in_site_header,
        forest.below(group_masks["content"]) > 0,
    ]
    name_features += [
        _safe_ratio(
            forest.below(prose_chars * in_group["content"]), forest.below(prose_chars)
        )[forest.roots]
    ]
    tag_features = [
        is_text,
        *(kinds[element] == kind for kind in range(1, len(TAG_KINDS))),
    ]
    tag_features += [forest.above(kinds == TAG_TO_KIND["article"])]
    parent = forest.parents[element]
    ancestor_features = [
        depth,
        link_density[parent],
        prose_ratio[parent],
        prose_ratio[forest.parents[parent]],
        n_blocks[parent],
    ]
    ancestor_features += [
        _safe_ratio(n_chars, n_chars[parent]),
        _safe_ratio(
            forest.before(prose_chars), forest.below(prose_chars)[forest.roots]
        ),
    ]
    sibling_features = [
        values[element]
        for values in _sibling_statistics(forest, kinds, n_chars, link_density)
    ]
    landmark_features = _landmark_distances(
        forest, kinds, prose_chars, depth, in_site_header
    )
    return np.array(
        [
            *density_features,
            *name_features,
            *tag_features,
            *ancestor_features,
            *sibling_features,
            *landmark_features,
        ],
        np.float32,
    ).T


def _name_group_masks(
    forest: DomForest, kinds: np.ndarray, own_chars: np.ndarray
) -> dict[str, np.ndarray]:
    """Return a mask of the matching nodes for each group in ``NAME_GROUPS``.

    An element that contains an ``h1`` and either is an ``article`` or holds most of the page's prose is not marked as
    boilerplate, even if it is a form or has a class such as "has-sidebar".
    """

    def compute_bitmask(tag: str, names: str) -> int:
        words = [
            stem
            for word in map(str.lower, NAME_WORD_PATTERN.findall(names))
            for stem in (word, *BOILERPLATE_STEM_PATTERN.findall(word))
        ]
        matched_groups = {TAG_TO_GROUP.get(tag), *map(WORD_TO_GROUP.get, words)}
        return sum(1 << group for group in matched_groups - {None})

    bitmask_cache = {
        element: compute_bitmask(*element)
        for element in set(zip(forest.tags, forest.names))
    }
    bitmasks = np.array(
        [bitmask_cache[element] for element in zip(forest.tags, forest.names)]
    )
    prose_chars = forest.below(own_chars - forest.link_chars)
    is_wrapper = (kinds == TAG_TO_KIND["article"]) | (
        2 * prose_chars > prose_chars[forest.roots]
    )
    bitmasks = np.where(
        is_wrapper & (forest.below(kinds == TAG_TO_KIND["h1"]) > 0),
        bitmasks & 1 << TAG_TO_GROUP["main"],
        bitmasks,
    )
    return {group: bitmasks >> bit & 1 for bit, group in enumerate(NAME_GROUPS)}


def _sibling_statistics(
    forest: DomForest, kinds: np.ndarray, n_chars: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    group_keys = np.where(
        forest.nodes == forest.roots, -1 - forest.page, forest.parents
    )
    order = np.argsort(group_keys, kind="stable")
    is_first_child = run_start_mask(group_keys[order])
    inverse_order = np.argsort(order)
    sizes = np.diff([*np.flatnonzero(is_first_child), len(order)])
    group_idx, position = ragged_indices(sizes)
    statistics = [sizes[group_idx], position, sizes[group_idx] - position]
    for values in (
        n_chars[order],
        link_density[order],
        kinds[order] == TAG_TO_KIND["p"],
    ):
        prev_values = np.where(is_first_child, -1, np.roll(values, 1))
        next_values = np.roll(np.where(is_first_child, -1, values), -1)
        statistics += [
            prev_values,
            next_values,
            (np.bincount(group_idx, values) / sizes)[group_idx],
        ]
    return [values[inverse_order] for values in statistics]


def _landmark_distances(
    forest: DomForest,
    kinds: np.ndarray,
    prose_chars: np.ndarray,
    depth: np.ndarray,
    in_site_header: np.ndarray,
) -> list[np.ndarray]:
    """Compute each node's position relative to the headline, the first prose after it and the most text-dense element.

    If a page has no headline, the article is assumed to start at the most text-dense element.
    """
    heading_rank = 2 * (kinds == TAG_TO_KIND["h1"]) + (kinds == TAG_TO_KIND["h2"])
    headline = forest.best(
        heading_rank * (forest.below(prose_chars) > 0) / (1 + 2 * in_site_header)
    )
    in_paragraph = kinds[forest.parents] > 0
    container = np.where(in_paragraph, forest.parents[forest.parents], forest.parents)
    densest = forest.best(np.bincount(container, prose_chars, len(prose_chars)))
    has_headline = heading_rank[headline] > 0
    first_block = forest.best(
        (prose_chars > 0)
        & (forest.nodes >= np.where(has_headline, forest.ends[headline], densest))
    )
    distances = [heading_rank[headline]]
    headline = np.where(has_headline, headline, container[first_block])
    for landmark in (headline, container[first_block], densest):
        common_depth = forest.above(forest.holds(landmark))
        distances += [
            depth[landmark] - common_depth,
            depth - common_depth,
            np.sign(forest.nodes - landmark),
        ]
    article_root = forest.best(
        depth * (forest.holds(headline) & forest.holds(first_block))
    )
    in_article = forest.above(forest.nodes == article_root)
    return [
        *distances,
        in_article,
        forest.holds(article_root),
        kinds[article_root] == TAG_TO_KIND["article"],
    ]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
