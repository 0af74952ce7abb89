"""Shingle sets, MinHash LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which every MinHash sample flips one bit. Samples shared by two documents cancel out in the
XOR of their bitmaps, so its population count reflects only the differing samples. This makes a compact sketch most
accurate at high similarities, the range that matters for deduplication.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quintet.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    run_start_mask,
    ragged_indices,
    window_hashes,
)
from quintet.llm.tasks import Columns
from quintet.llm.words import WordBatch

SKETCH_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>, tags binary, sketch binary"
BUCKET_HASH_BITS = 54
TOLERANCE_STD_DEVS = 6


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 2e-6, and one at 80% with 5e-9.
    """

    percent: int = 75
    shingle_words: int = 5
    n_bands: int = 48
    band_samples: int = 5
    sketch_bits: int = 512

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.sketch_bits % 64
            or self.n_bands > 1 << (63 - BUCKET_HASH_BITS)
        ):
            raise ValueError(
                "Expected 1 to 100 percent, a multiple of 64 sketch bits and at most 512 bands."
            )

    @property
    def n_samples(self) -> int:
        """Number of MinHash samples per shingle set."""
        return self.n_bands * self.band_samples

    def shingle_sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A non-blank text has at least one shingle."""
        words = WordBatch([text.lower() for text in texts])
        padding = self.shingle_words - 1
        offsets = lengths_to_offsets(words.counts + padding)
        text_idx, word_idx = ragged_indices(words.counts)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[offsets[text_idx] + word_idx] = words.hashes()
        shingles = mix64(window_hashes(padded_hashes, self.shingle_words))
        n_windows = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        sorted_shingles = (
            np.sort(shingles[offset : offset + n])
            for offset, n in zip(offsets.tolist(), n_windows.tolist())
        )
        return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]

    def summarise(self, texts: Sequence[bytes]) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns. A bucket ID's high bits hold its band; its tag is the low 32 bits."""
        shingle_sets = self.shingle_sets(texts)
        samples = self._samples(shingle_sets)
        band_hashes = mix64(
            samples.reshape(len(shingle_sets), self.n_bands, -1).sum(axis=2)
        ) >> (64 - BUCKET_HASH_BITS)
        buckets = np.arange(self.n_bands) << BUCKET_HASH_BITS | band_hashes.astype(
            np.int64
        )
        bit_idx = np.arange(len(shingle_sets))[:, None] * self.sketch_bits + (
            samples % self.sketch_bits
        ).astype(np.int64)
        parities = (
            np.bincount(
                bit_idx.ravel(), minlength=len(shingle_sets) * self.sketch_bits
            ).reshape(len(shingle_sets), -1)
            % 2
        )
        return (
            [len(shingles) for shingles in shingle_sets],
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            list(buckets),
            [tags.tobytes() for tags in buckets.astype(np.uint32)],
            [sketch.tobytes() for sketch in np.packbits(parities, axis=1)],
        )

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of two sets from the Hamming distance between their odd sketches."""
        parity_bias = np.maximum(
            1 - 2 * hamming_distance / self.sketch_bits, np.finfo(float).tiny
        )
        return np.maximum(
            0, 1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias)
        )

    def is_plausible(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Check whether the estimated similarity could meet the threshold, allowing for sampling and sketch error."""
        max_distance = 1 - self.percent / 100
        load = 8 * self.n_samples * max_distance / self.sketch_bits
        sampling_variance = max_distance * (1 - max_distance) / self.n_samples
        sketch_variance = (
            self.sketch_bits * (np.expm1(load) - load) / (4 * self.n_samples) ** 2
        )
        return self.estimate(
            hamming_distance
        ) >= 1 - max_distance - TOLERANCE_STD_DEVS * np.sqrt(
            sampling_variance + sketch_variance
        )

    def _samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's minimum under ``n_samples`` permutations, hashing each with its permutation's seed."""
        seeds = mix64(np.arange(1, self.n_samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(shingles)
        min_hashes = np.zeros((self.n_samples, len(shingle_sets)), np.uint64)
        min_hashes[:, sizes > 0] = [
            np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
            for factor in seeds.astype(np.uint32) | 1
        ]
        return mix64(np.ascontiguousarray(min_hashes.T) + seeds)
