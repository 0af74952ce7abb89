"""Vectorized tokenization of a batch of texts, representing words as offsets and hashes rather than strings."""

from collections.abc import Sequence

import numpy as np

from quintet.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, ragged_indices


class WordBatch:
    """A batch of texts split on ASCII whitespace. The words of text ``i`` have indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, b" " * 8])
        self._origins = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        byte_values = np.frombuffer(self._data, np.uint8)
        is_whitespace = (byte_values == ord(" ")) | (
            (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
        )
        word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.bounds)

    def starts_in(self, text_idx: int) -> np.ndarray:
        """Return the starting byte offset of each word within the given text."""
        return (
            self._starts[self.bounds[text_idx] : self.bounds[text_idx + 1]]
            - self._origins[text_idx]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of all its 8-byte chunks."""
        lengths = self._ends - self._starts
        hashes = self._hash_eight(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = ragged_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        offsets = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            self._hash_eight(
                self._starts[word_idx] + offsets, lengths[word_idx] - offsets
            ),
        )
        return hashes

    def _hash_eight(self, offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        bytes_left = bytes_left.astype(np.uint64)
        return mix64(
            (chunks[offsets] << (64 - 8 * np.minimum(bytes_left, 8)))
            + bytes_left * GOLDEN_GAMMA
        )
