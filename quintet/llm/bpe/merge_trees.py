"""Apply BPE merges using one segment tree per pre-tokenized piece, vectorized across pieces.

A tree's leaves hold the ranks of the piece's adjacent pairs, each tagged with its position, and an internal node holds
the minimum of its children. The root thus identifies the leftmost pair of lowest rank. A merge updates three leaves and
their ancestors, so a piece of n bytes takes O(n log n) steps however repetitive it is.
"""

from dataclasses import dataclass

import numpy as np

EMPTY_TOKEN = -1


@dataclass(frozen=True)
class Merges:
    """BPE merge table: sorted token pairs, their ranks, and the merged token for each rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> "Merges":
        """Build a merge table from ``(left, right, result)`` token ids listed in rank order."""
        left, right, results = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        ranks = np.argsort(pairs, kind="stable")
        return cls(pairs[ranks], ranks, results)

    @property
    def no_rank(self) -> int:
        """The sentinel rank for unmergeable pairs, greater than any valid rank."""
        return len(self.results)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each token pair. Pairs containing ``EMPTY_TOKEN`` never merge."""
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], self.no_rank)


class RankSegmentTrees:
    """One segment tree per row of ``ranks``, whose width must be a power of two."""

    def __init__(self, ranks: np.ndarray):
        n_trees, self._width = ranks.shape
        self._depth = self._width.bit_length() - 1
        nodes = np.zeros((n_trees, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks << self._depth | np.arange(self._width)
        for level_start in (1 << level for level in reversed(range(self._depth))):
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()
        self._levels = np.arange(self._depth + 1)[:, None]

    def lowest(self, trees: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position in each of ``trees``."""
        roots = self._nodes[trees * (2 * self._width) + 1]
        return roots >> self._depth, roots & (self._width - 1)

    def update(
        self, trees: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf in each of ``trees`` and recompute its ancestors.

        Each ancestor is the running minimum of the leaf and the siblings along the path to the root.
        """
        path = trees * (2 * self._width) + ((self._width + positions) >> self._levels)
        candidates = np.empty_like(path)
        candidates[0] = ranks << self._depth | positions
        candidates[1:] = self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(candidates)


def apply_merges(pieces: np.ndarray, merges: Merges) -> np.ndarray:
    """Merge each row of tokens until no mergeable pair remains, replacing consumed tokens with ``EMPTY_TOKEN``.

    Rows must be padded to a power-of-two width with at least one ``EMPTY_TOKEN``. Each row is treated as a circular
    doubly linked list, so the padding is adjacent to both ends.
    """
    n_pieces, width = pieces.shape
    trees = RankSegmentTrees(merges.rank(pieces, np.roll(pieces, -1, axis=1)))
    tokens = pieces.flatten()
    flat_idx = np.arange(pieces.size).reshape(pieces.shape)
    next_idx = np.roll(flat_idx, -1, axis=1).ravel()
    prev_idx = np.roll(flat_idx, 1, axis=1).ravel()
    rows = np.arange(n_pieces)
    while len(rows):
        rank, position = trees.lowest(rows)
        mergeable = rank < merges.no_rank
        rows = rows[mergeable]
        position = position[mergeable]
        merged = merges.results[rank[mergeable]]
        row_offsets = rows * width
        left = row_offsets + position
        before, right = prev_idx[left], next_idx[left]
        after = next_idx[right]
        tokens[left], tokens[right] = merged, EMPTY_TOKEN
        next_idx[left], prev_idx[after] = after, left
        trees.update(rows, right - row_offsets, merges.no_rank)
        trees.update(rows, position, merges.rank(merged, tokens[after]))
        trees.update(rows, before - row_offsets, merges.rank(tokens[before], merged))
    return tokens.reshape(pieces.shape)
