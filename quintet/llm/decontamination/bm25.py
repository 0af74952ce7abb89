"""BM25 inverted index that uses block-max WAND to retrieve every entry scoring above a threshold.

Entries are grouped into blocks, and the index stores each term's maximum weight per block (Ding and Suel, "Faster
top-k document retrieval using block-max indexes", 2011). A query first sums these maxima to find the blocks that
could reach the threshold (Dimopoulos, Nepomnyachiy and Suel, 2013). Within those live blocks, WAND advances the term
cursors from pivot to pivot. Queries are vectorized as the rows of a matrix. Both steps prune only entries that
provably score below the threshold.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quintet.llm.arrays import (
    lengths_to_offsets,
    batch_slices_by_weight,
    run_start_mask,
    ragged_indices,
)

K1, B = 1.2, 0.75
NO_WORD, NO_TERM = 0, -1
BLOCK_ENTRIES = 4
PRESUMED_SHARE = 0.3
REACHED = 1 - 1e-6
CELLS_AT_ONCE = 1 << 20
END = np.iinfo(np.int64).max


class Bm25Index:
    """Inverted index with postings sorted by ``term * n_entries + entry`` and weights normalized by entry threshold.

    Entries and queries are matrices of word hashes with one row each, right-padded with ``NO_WORD``. An entry's
    threshold is the smaller of ``score_share`` times its score against itself and the lowest score of any ``run_words``
    consecutive words in it. This guarantees that any query containing such a run retrieves the entry.
    """

    def __init__(self, entries: np.ndarray, score_share: float, run_words: int):
        self.n_entries = len(entries)
        self.n_blocks = -(-len(entries) // BLOCK_ENTRIES)
        is_word = entries != NO_WORD
        self.vocabulary, terms = np.unique(entries[is_word], return_inverse=True)
        postings, posting_idx, term_freq = np.unique(
            terms * self.n_entries + np.nonzero(is_word)[0],
            return_inverse=True,
            return_counts=True,
        )
        term_ids, entry_ids = np.divmod(postings, self.n_entries)
        doc_freq = np.bincount(term_ids)[term_ids]
        lengths = is_word.sum(axis=1)
        idf = np.log1p((self.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        weights = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * lengths[entry_ids] / lengths.mean()))
        )

        word_weights = np.full(entries.shape, np.inf)
        word_weights[is_word] = (weights / term_freq)[posting_idx]
        min_run_scores = (
            np.lib.stride_tricks.sliding_window_view(word_weights, run_words, axis=1)
            .sum(axis=2)
            .min(axis=1)
        )
        self.thresholds = np.minimum(
            score_share * np.bincount(entry_ids, weights), min_run_scores
        )
        norm_weights = weights / self.thresholds[entry_ids]
        self.postings = np.append(postings, END)
        self.shares = np.append(norm_weights, 0)

        block_keys = term_ids * self.n_blocks + entry_ids // BLOCK_ENTRIES
        self.term_blocks, self.block_maxima = _max_by_key(block_keys, norm_weights)
        # Common words occur in every block and have low weights, so block pruning assumes they match to avoid lookups.
        is_low_weight = _low_weight_mask(entry_ids, norm_weights)
        self.heavy_blocks, self.heavy_maxima = _max_by_key(
            block_keys[~is_low_weight], norm_weights[~is_low_weight]
        )
        self.heavy_bounds = np.searchsorted(
            self.heavy_blocks, np.arange(len(self.vocabulary) + 1) * self.n_blocks
        )
        low_weight_sums = np.bincount(
            entry_ids[is_low_weight],
            norm_weights[is_low_weight],
            self.n_blocks * BLOCK_ENTRIES,
        )
        self.presumed = low_weight_sums.reshape(-1, BLOCK_ENTRIES).max(axis=1)

    def terms(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or ``NO_TERM`` if it is out of vocabulary."""
        return (
            pc.index_in(pa.array(word_hashes), pa.array(self.vocabulary))
            .fill_null(NO_TERM)
            .to_numpy()
        )

    def search(self, queries: np.ndarray) -> list[tuple[int, int, float]]:
        """Return every ``(query, entry, BM25 score)`` that meets the entry's threshold, given rows of term IDs."""
        queries = np.sort(queries, axis=1)
        queries[:, 1:][queries[:, 1:] == queries[:, :-1]] = NO_TERM
        block_counts = np.append(np.diff(self.heavy_bounds), 0).take(queries)
        hits = []
        for query_batch in batch_slices_by_weight(
            block_counts.sum(axis=1), CELLS_AT_ONCE
        ):
            query_ids, block_ids = self._live_blocks(
                queries[query_batch], block_counts[query_batch]
            )
            for pair_batch in batch_slices_by_weight(
                np.full(len(query_ids), queries.shape[1]), CELLS_AT_ONCE
            ):
                hits += self._wand(
                    queries,
                    query_batch.start + query_ids[pair_batch],
                    block_ids[pair_batch],
                )
        return hits

    def _live_blocks(
        self, queries: np.ndarray, block_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = np.flatnonzero(block_counts)
        cell_idx, offsets = ragged_indices(block_counts.ravel()[cells])
        positions = self.heavy_bounds[queries.ravel()[cells]][cell_idx] + offsets
        pair_keys = (cells // queries.shape[1])[
            cell_idx
        ] * self.n_blocks + self.heavy_blocks[positions] % self.n_blocks
        pair_keys, pair_idx = np.unique(pair_keys, return_inverse=True)
        query_ids, block_ids = np.divmod(pair_keys, self.n_blocks)
        is_live = (
            np.bincount(pair_idx, self.heavy_maxima[positions])
            + self.presumed[block_ids]
            >= REACHED
        )
        return query_ids[is_live], block_ids[is_live]

    def _wand(
        self, queries: np.ndarray, query: np.ndarray, block_ids: np.ndarray
    ) -> list[tuple[int, int, float]]:
        terms = queries[query].astype(np.int64)
        block_keys = terms * self.n_blocks + block_ids[:, None]
        positions = np.searchsorted(self.term_blocks, block_keys)
        upper_bounds = np.where(
            self.term_blocks[positions] == block_keys, self.block_maxima[positions], 0
        )
        start, stop = block_ids * BLOCK_ENTRIES, np.minimum(
            (block_ids + 1) * BLOCK_ENTRIES, self.n_entries
        )
        is_active, hits = upper_bounds.sum(axis=1) >= REACHED, []
        while is_active.any():
            query, terms, upper_bounds, start, stop = (
                state[is_active] for state in (query, terms, upper_bounds, start, stop)
            )
            cursors = np.searchsorted(
                self.postings, terms * self.n_entries + start[:, None]
            )
            current = np.where(
                upper_bounds > 0,
                self.postings[cursors] - terms.clip(0) * self.n_entries,
                END,
            )
            order = np.argsort(current, axis=1)
            meets_threshold = (
                np.take_along_axis(upper_bounds, order, axis=1).cumsum(axis=1)
                >= REACHED
            )
            pivot = np.minimum(
                np.where(
                    meets_threshold, np.take_along_axis(current, order, axis=1), END
                ).min(axis=1),
                stop,
            )
            is_aligned = (current.min(axis=1) == pivot) & (pivot < stop)
            norm_scores = np.where(
                current == pivot[:, None], self.shares[cursors], 0
            ).sum(axis=1)
            is_hit = is_aligned & (norm_scores >= REACHED)
            hits += zip(
                query[is_hit].tolist(),
                pivot[is_hit].tolist(),
                (norm_scores[is_hit] * self.thresholds[pivot[is_hit]]).tolist(),
            )
            start = pivot + is_aligned
            is_active = start < stop
        return hits


def _max_by_key(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(sorted_keys))
    return np.append(sorted_keys[starts], END), np.append(
        np.maximum.reduceat(values, starts), 0
    )


def _low_weight_mask(entry_ids: np.ndarray, norm_weights: np.ndarray) -> np.ndarray:
    """Return a mask of each entry's lowest-weight postings, up to a cumulative weight of ``PRESUMED_SHARE``."""
    order = np.lexsort((norm_weights, entry_ids))
    prefix_sums = np.append(0, np.cumsum(norm_weights[order]))
    mask = np.empty(len(norm_weights), bool)
    mask[order] = (
        prefix_sums[1:]
        - prefix_sums[lengths_to_offsets(np.bincount(entry_ids))[entry_ids[order]]]
        <= PRESUMED_SHARE
    )
    return mask
