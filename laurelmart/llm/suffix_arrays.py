"""Suffix array construction for a corpus shard, and vectorised binary search for word sequences."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """The ``queries`` whose first ``length`` words match, with occurrences at ``suffixes[low:high]``."""

    length: int
    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of ``symbols`` in lexicographic order.

    Symbols must be non-negative, and the last must be a unique sentinel. Each pass doubles the sorted
    prefix length and sorts only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    suffixes, tied = np.arange(size), np.arange(size)
    rank, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        positions = suffixes[tied]
        keys = (
            rank[positions] << 32
            | rank[np.minimum(positions + prefix_length, size - 1)]
        )
        order = np.argsort(keys)
        positions, keys = positions[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[tied] = positions
        rank[positions] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length = 2 * prefix_length
    return suffixes


def search_suffixes(
    symbols: np.ndarray, suffixes: np.ndarray, query_symbols: np.ndarray
) -> Iterator[Matches]:
    """Search for every suffix of ``query_symbols``, yielding the matches at each successive prefix length.

    Negative symbols never match. ``query_symbols`` must end with one, and must not contain the
    sentinel that ends ``symbols``.
    """
    queries = np.flatnonzero(query_symbols >= 0)
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(suffixes))

    def find_lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = symbols[suffixes[mid] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low

    for depth in range(len(query_symbols)):
        targets = query_symbols[queries + depth]
        low = find_lower_bound(targets, low, high, depth)
        high = find_lower_bound(targets + 1, low, high, depth)
        has_match = low < high
        queries, low, high = queries[has_match], low[has_match], high[has_match]
        if not len(queries):
            return
        yield Matches(depth + 1, queries, low, high)
