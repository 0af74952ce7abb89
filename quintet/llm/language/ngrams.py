"""Character n-gram language models, trained on all labelled documents."""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintet.llm.arrays import lengths_to_offsets, ragged_indices, window_hashes
from quintet.llm.corpus import utf8_bytes
from quintet.llm.tasks import Batches, Columns, map_batches, iter_column_slices

NGRAM_ORDERS = (2, 4)
SMOOTHING = 0.1
SEGMENT_LETTERS = 32
BUCKET_BITS = 18
MODEL_BITS = 23
MAX_LANGUAGES = 1 << 15
SLICE_BYTES = 1 << 17
SPACE = ord(" ")


def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
        for c in characters
    )
    return np.fromiter(normalized, np.uint32)


class NormalizedTexts:
    """A batch of texts, normalised to lowercase words delimited by single spaces and concatenated into one array."""

    def __init__(self, texts: Sequence[str], normalization_table: np.ndarray):
        symbols = normalization_table.take(
            np.frombuffer(
                "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
            )
        )
        offsets = lengths_to_offsets([len(text) + 2 for text in texts])
        keep_mask = symbols != SPACE
        keep_mask[1:] |= symbols[:-1] != SPACE
        keep_mask[offsets[:-1]] = True
        keep_idx = np.flatnonzero(keep_mask)
        self.bounds = np.searchsorted(keep_idx, offsets)
        self._symbols = np.concatenate(
            [symbols.take(keep_idx), np.zeros(max(NGRAM_ORDERS), np.uint64)]
        )

    def buckets(self, order: int, bits: int) -> np.ndarray:
        """Return the hash bucket of the n-gram at each position, or the sentinel 2^bits if it crosses a text boundary."""
        buckets = (
            window_hashes(self._symbols, order)[: self.bounds[-1]] >> (64 - bits)
        ).view(np.int64)
        for offset_from_end in range(1, order):
            buckets[np.maximum(self.bounds[1:] - offset_from_end, self.bounds[:-1])] = (
                1 << bits
            )
        return buckets


@dataclass(frozen=True)
class NgramModel:
    """Log probability ratios for each language and n-gram bucket, relative to a uniform distribution."""

    languages: list[str]
    log_ratios: np.ndarray
    folding: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame) -> "NgramModel":
        """Fit the model by counting all n-grams in ``text`` per ``lang``. Rows with a null in either are ignored.

        Each task pre-aggregates its counts before the shuffle. The model is capped at about 2^``MODEL_BITS`` cells
        regardless of corpus size, so more languages means fewer buckets per language.
        """
        labelled = labelled.select("text", "lang").dropna()
        languages = _collect_languages(labelled)
        bits = min(BUCKET_BITS, MODEL_BITS - (len(languages) - 1).bit_length())
        shape = (len(languages), (1 << bits) + 1)
        normalization_table = _build_normalization_table()
        language_offsets = {
            language: row * shape[1] for row, language in enumerate(languages)
        }

        def count_ngrams(batches: Batches) -> Iterator[Columns]:
            counts = np.zeros(shape[0] * shape[1], np.int64)
            for texts, labels in iter_column_slices(batches, SLICE_BYTES):
                normalized = NormalizedTexts(
                    [text.decode(errors="replace") for text in texts],
                    normalization_table,
                )
                row_offsets = np.repeat(
                    [language_offsets[label] for label in labels],
                    np.diff(normalized.bounds),
                )
                for order in NGRAM_ORDERS:
                    np.add.at(counts, row_offsets + normalized.buckets(order, bits), 1)
            yield np.flatnonzero(counts), counts[counts > 0]

        partial_counts = map_batches(
            labelled.select(utf8_bytes("text"), "lang"),
            count_ngrams,
            "cell bigint, n bigint",
        )
        totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full(shape, SMOOTHING)
        counts.flat[totals["cell"].to_numpy()] += totals["n"].to_numpy()
        counts[:, -1] = counts[:, :-1].mean(axis=1)
        return cls(
            languages,
            np.log(counts / counts[:, -1:]).astype(np.float32),
            normalization_table,
        )

    def segment_scores(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood of each segment under each language, and the number of segments per text.

        The last row is all zeros and represents unknown languages. Because n-grams overlap, scores are divided by the
        number of times each character is counted.
        """
        normalized = NormalizedTexts(texts, self.folding)
        n_segments = np.maximum(1, np.diff(normalized.bounds) // SEGMENT_LETTERS)
        text_idx, segment_idx = ragged_indices(n_segments)
        starts = normalized.bounds[text_idx] + segment_idx * SEGMENT_LETTERS
        scores = np.zeros((len(self.languages) + 1, len(starts)))
        for order in NGRAM_ORDERS:
            buckets = normalized.buckets(
                order, self.log_ratios.shape[1].bit_length() - 1
            )
            for row, log_ratios in enumerate(self.log_ratios):
                scores[row] += np.add.reduceat(log_ratios.take(buckets), starts)
        return scores / sum(NGRAM_ORDERS), n_segments


def _collect_languages(labelled: DataFrame) -> list[str]:
    languages = [
        lang
        for (lang,) in labelled.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has over {MAX_LANGUAGES} values, which is more than there are languages."
        )
    return sorted(languages)
