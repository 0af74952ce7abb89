"""Pairwise document comparison within a tile, a bounded-size subset of one LSH bucket.

Pairs stay local to the task and are never shuffled. Sketches select the candidates whose texts need to be fetched, and
exact verification then emits at most one edge per document.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from quintet.llm.arrays import (
    lengths_to_offsets,
    batch_slices_by_weight,
    run_start_mask,
)
from quintet.llm.neardup.sketches import MinHashConfig
from quintet.llm.tasks import SLICE_BYTES

TILE_COLUMNS = (
    "tile",
    "band",
    "doc_id",
    "component",
    "asks",
    "answers",
    "n_shingles",
    "tags",
    "sketch",
)


def find_candidate_pairs(
    tile: Sequence[tuple], config: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe (``asks``) and target (``answers``) row indices of candidate pairs, sorted by probe index.

    A pair is skipped if it is already connected, or if it shares an earlier band and so is compared in another tile.
    """
    _, bands, _, components, is_probe, is_target, sizes, tags, sketches = tile[
        : len(TILE_COLUMNS)
    ]
    components, is_probe, is_target, sizes = map(
        np.array, (components, is_probe, is_target, sizes)
    )
    pair_mask = is_probe[:, None] & is_target & (components[:, None] != components)
    probe_idx, target_idx = np.nonzero(pair_mask & ~np.tril(pair_mask.T))
    for earlier_band_tags in (
        np.frombuffer(b"".join(tags), np.uint32).reshape(len(tags), -1).T[: bands[0]]
    ):
        if not len(probe_idx):
            break
        tags_differ = earlier_band_tags[probe_idx] != earlier_band_tags[target_idx]
        probe_idx = probe_idx[tags_differ]
        target_idx = target_idx[tags_differ]

    bitmaps = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    hamming_distance = np.bitwise_count(bitmaps[probe_idx] ^ bitmaps[target_idx]).sum(
        axis=1
    )
    min_sizes = np.minimum(sizes[probe_idx], sizes[target_idx])
    max_sizes = np.maximum(sizes[probe_idx], sizes[target_idx])
    is_candidate = config.is_plausible(hamming_distance) & (
        100 * min_sizes >= config.percent * max_sizes
    )
    return probe_idx[is_candidate], target_idx[is_candidate]


def filter_candidate_rows(
    tile: Sequence[tuple], config: MinHashConfig
) -> Iterator[list]:
    """Yield the rows of the tile that belong to at least one candidate pair."""
    for row in np.union1d(*find_candidate_pairs(tile, config)).tolist():
        yield [column[row] for column in tile]


def find_verified_edges(
    tile: Sequence[tuple], config: MinHashConfig
) -> set[tuple[int, int]]:
    """Verify candidate pairs by exact Jaccard similarity and return ``(component, root)`` edges.

    The root is the minimum ID among the merged components. The tile's last column must be the text.
    """
    probe_idx, target_idx = find_candidate_pairs(tile, config)
    shingle_sets, n_distinct = _encode_shingle_sets(tile[-1], config)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    components = np.array(tile[TILE_COLUMNS.index("component")])
    roots = components.copy()
    in_probe = np.zeros(n_distinct, bool)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(probe_idx)), len(probe_idx)]
    ):
        probe, targets = probe_idx[start], target_idx[start:stop]
        targets = targets[roots[targets] != roots[probe]]
        if not len(targets):
            continue
        in_probe[shingle_sets[probe]] = True
        is_shared = in_probe[
            np.concatenate([shingle_sets[target] for target in targets.tolist()])
        ]
        in_probe[shingle_sets[probe]] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[targets])[:-1], dtype=np.int64
        )
        matches = targets[
            100 * overlap >= config.percent * (sizes[probe] + sizes[targets] - overlap)
        ]
        roots_to_merge = roots[np.append(matches, probe)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return {
        (component, root)
        for component, root in zip(components.tolist(), roots.tolist())
        if component != root
    }


def _encode_shingle_sets(
    texts: Sequence[bytes], config: MinHashConfig
) -> tuple[list[np.ndarray], int]:
    batch_slices = batch_slices_by_weight(
        np.array([len(text) for text in texts]), SLICE_BYTES
    )
    shingle_sets = [
        shingles
        for batch_slice in batch_slices
        for shingles in config.shingle_sets(texts[batch_slice])
    ]
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    return np.split(
        shingle_ids, np.cumsum([len(shingles) for shingles in shingle_sets])[:-1]
    ), len(vocabulary)
