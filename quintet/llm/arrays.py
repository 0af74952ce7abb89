"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values, indexed by start position."""
    hashes = np.zeros(max(0, len(values) - width + 1), np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    return hashes


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert sequence lengths to start offsets in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and position within that sequence, given the sequence lengths."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - lengths_to_offsets(lengths)[sequence_ids],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def batch_slices_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each with a total weight below ``limit`` excluding its last element."""
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return [
        slice(start, stop) for start, stop in pairwise([*batch_starts, len(weights)])
    ]
