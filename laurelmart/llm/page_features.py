"""Vectorised feature extraction and content node selection for batches of DOM trees."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from laurelmart.llm.dom import Page
from laurelmart.llm.texts import (
    lengths_to_offsets,
    iter_group_indices,
    factorize,
    lengths_to_segment_ids,
)

# An out-of-vocabulary token gets this fraction of the weight of a known prefix or suffix of one of these lengths.
AFFIX_WEIGHT = 0.9
AFFIX_LENGTHS = range(14, 2, -1)


class Forest:
    """The DOM ``nodes`` of several pages, flattened into one sequence. Each root is its own parent."""

    def __init__(self, pages: Sequence[Page]) -> None:
        node_counts = [len(page.nodes) for page in pages]
        self.pages = pages
        self.nodes = [node for page in pages for node in page.nodes]
        self.bounds = lengths_to_offsets(node_counts)
        self.owners = lengths_to_segment_ids(node_counts)
        self.roots = self.bounds[self.owners]
        self.parents = self.roots + np.array(
            [node.parent for node in self.nodes], np.intp
        )
        self.depths = np.array([node.depth for node in self.nodes], np.intp)
        self.lengths = np.array([len(node.text) for node in self.nodes], np.int64)
        self._levels = [
            level for depth, level in iter_group_indices(self.depths) if depth
        ]

    def below(self, node_values: Sequence) -> np.ndarray:
        """Sum ``node_values`` over each node's subtree."""
        sums = np.array(node_values, float)
        for level in reversed(self._levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def inherited(self, node_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Accumulate ``node_values`` with ``combine`` along the path from the root to each node."""
        values = np.array(node_values)
        for level in self._levels:
            values[level] = combine(values[level], values[self.parents[level]])
        return values

    def best_choice(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that maximise the sum of ``log_odds`` under the tree constraints.

        Selecting a node requires selecting its parent and, if it has children, at least one child.
        """
        scores = np.array(log_odds, float)
        child_gains = np.zeros(len(log_odds))
        best_child_score = np.where(self.lengths > 0, 0, -np.inf)
        for level in reversed(self._levels):
            scores[level] += child_gains[level] + np.minimum(best_child_score[level], 0)
            np.add.at(child_gains, self.parents[level], np.maximum(scores[level], 0))
            np.maximum.at(best_child_score, self.parents[level], scores[level])
        roots = self.bounds[:-1]
        scores[roots] += child_gains[roots] + np.minimum(best_child_score[roots], 0)
        is_candidate = (scores > 0) | (scores == best_child_score[self.parents]) & (
            self.depths > 0
        )
        return self.inherited(is_candidate, np.logical_and)

    def features(self, weights: Mapping[str, float]) -> np.ndarray:
        """Build the ``[feature, node]`` matrix. ``weights`` maps tokens and tags such as ``<p>`` to content scores."""
        parents = self.parents
        roots = self.roots
        is_leaf = self.lengths > 0
        indices = np.arange(len(self.nodes))
        non_link_chars = self.lengths - np.array(
            [node.link_chars for node in self.nodes]
        )
        chars = self.below(self.lengths) + 1
        prose = self.below(non_link_chars) + 1
        leaves = self.below(is_leaf)
        link_density = 1 - prose / chars
        mean_length = chars / np.maximum(leaves, 1)
        prose_ratio = prose / prose[roots]
        controls = self.below([node.controls for node in self.nodes])
        # The container of the article's paragraphs has the most non-link text in its direct children.
        child_prose = np.bincount(parents, non_link_chars, len(indices))
        body_score = child_prose / np.maximum(
            np.maximum.reduceat(child_prose, self.bounds[:-1])[self.owners], 1
        )
        density_features = [
            *(
                chars,
                leaves,
                mean_length,
                link_density,
                controls,
                prose_ratio,
                body_score,
            ),
            chars / self.below([node.tags for node in self.nodes]),
            self.below(
                [node.text.endswith((".", "!", "?", "。")) for node in self.nodes]
            )
            / np.maximum(leaves, 1),
        ]

        headlines = (
            roots
            + np.array([_find_headline(page) for page in self.pages], np.intp)[
                self.owners
            ]
        )
        contains_headline = self.below(indices == headlines) > 0
        contains_body = self.below(body_score == 1) > 0
        char_offsets = lengths_to_offsets(self.lengths)[:-1]
        position_features = [
            *(
                is_leaf,
                self.depths,
                contains_headline,
                contains_body,
                np.sign(indices - headlines),
            ),
            (char_offsets - char_offsets[roots]) / chars[roots],
            self.inherited(~contains_headline * 1, np.add),
            self.inherited(~contains_body * 1, np.add),
            self.inherited(np.where(contains_headline, 0, controls), np.maximum),
        ]

        markups, markup_ids = factorize(
            np.array([f"<{node.tag}>{node.attributes}" for node in self.nodes], object)
        )
        unique_nodes = [
            self.nodes[i] for i in np.unique(markup_ids, return_index=True)[1]
        ]
        token_weights = [
            [_get_token_weight(token, weights) for token in node.tokens] or [0]
            for node in unique_nodes
        ]
        tag_weight = np.array(
            [weights.get(f"<{node.tag}>", 0) for node in unique_nodes], float
        )[markup_ids] * (self.depths > 0)
        min_weight, max_weight = (
            np.array([*map(agg, token_weights)], float)[markup_ids]
            for agg in (min, max)
        )
        markup_features = [
            *(tag_weight, tag_weight[parents], min_weight, max_weight),
            *(self.inherited(w, np.maximum) for w in (tag_weight, max_weight)),
            *(self.inherited(w, np.minimum) for w in (tag_weight, min_weight)),
            *(
                self.inherited(np.where(contains_headline, 0, w), np.minimum)
                for w in (tag_weight, min_weight)
            ),
        ]

        _, group_ids, sizes = np.unique(
            parents * len(markups) + markup_ids, return_inverse=True, return_counts=True
        )
        n_same_markup = sizes[group_ids]
        n_siblings = np.bincount(parents, self.depths > 0, len(indices))[parents]
        by_parent = np.argsort(parents, kind="stable")
        is_sibling = (parents[by_parent[1:]] == parents[by_parent[:-1]]) & (
            self.depths[by_parent[:-1]] > 0
        )
        left = by_parent[:-1][is_sibling]
        right = by_parent[1:][is_sibling]
        prev_sibling = indices.copy()
        next_sibling = indices.copy()
        prev_sibling[right], next_sibling[left] = left, right
        neighbour_features = [
            *(
                n_siblings,
                n_same_markup,
                chars / chars[parents],
                self.inherited(np.where(is_leaf, 0, n_same_markup), np.maximum),
            ),
            *(
                values[idx]
                for idx in (prev_sibling, next_sibling, parents)
                for values in (link_density, mean_length)
            ),
            *(
                values[idx]
                for idx in (parents, parents[parents])
                for values in (body_score, prose_ratio)
            ),
        ]
        return np.array(
            [
                *density_features,
                *position_features,
                *markup_features,
                *neighbour_features,
            ],
            np.float32,
        )


def _get_token_weight(token: str, weights: Mapping[str, float]) -> float:
    """Return a token's weight, falling back to its strongest known affix for compounds such as ``usercomments``."""
    if token in weights:
        return weights[token]
    prefixes = (token[:length] for length in AFFIX_LENGTHS)
    suffixes = (token[-length:] for length in AFFIX_LENGTHS)
    affix_weights = [
        next((weights[part] for part in parts if part in weights), 0)
        for parts in (prefixes, suffixes)
    ]
    # Use a two-letter prefix, as in ``adbox``, only if the remainder is also a known token.
    if token[2:] in weights:
        affix_weights.append(weights.get(token[:2], 0))
    return AFFIX_WEIGHT * max(affix_weights, key=abs)


def _find_headline(page: Page) -> int:
    """Return the index of the headline node.

    Prefer the longest heading contained in the title, then a link-free block that matches more than
    half of the title, then the last ``h1``, and finally the root.
    """
    title = page.title
    headings = [
        (i, node)
        for i, node in enumerate(page.nodes)
        if node.tag in ("h1", "h2") and node.text
    ]
    matches = [(len(node.text), -i) for i, node in headings if node.text in title]
    if not matches:
        non_link_blocks = (
            (i, node.text) for i, node in enumerate(page.nodes) if not node.link_chars
        )
        matches = [
            (len(text), -i)
            for i, text in non_link_blocks
            if 2 * len(text) > len(title) and text in title
        ]
    return (
        -max(matches)[1]
        if matches
        else max((i for i, node in headings if node.tag == "h1"), default=0)
    )
