"""Retrieve candidate benchmark items for every passage in a batch of texts and verify them by n-gram overlap."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from quintet.llm.arrays import ragged_indices
from quintet.llm.decontamination.bm25 import NO_TERM, NO_WORD, Bm25Index
from quintet.llm.words import WordBatch

LEAK_SCHEMA = "struct<item_id: bigint, bm25: double, question_overlap: double, answer_overlap: double>"

ASCII_NORMALIZATION_TABLE = bytes(
    ord(chr(b).lower() if chr(b).isalnum() else " ") for b in range(128)
) + bytes(range(128, 256))
NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
# Kana and Han are written without spaces, so each character is treated as a word.
UNSPACED_SCRIPTS = re.compile("[\u3040-\u30ff\u3400-\u9fff]")


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and window sizes for contamination detection.

    Overlap is the fraction of a question's or answer's words covered by n-grams of length ``gram_words`` that also
    occur in the document near a retrieved passage. An item is leaked if its question overlap is at least
    ``min_overlap`` and at least ``min_words`` words match across the question and answer, or if any ``run_words``
    consecutive words of either one match.
    """

    run_words: int = 13
    gram_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    entry_words: int = 16
    score_share: float = 0.5

    def __post_init__(self):
        if not 0 < self.run_words <= self.entry_words:
            raise ValueError("An index entry must be at least as long as a run.")


class ItemMatcher:
    """BM25 index of ``(item_id, question, answer)`` benchmark items, with their word hashes for verification.

    Index entries overlap so that every span of ``run_words`` words falls within one entry. Passages overlap so that
    every span of ``entry_words`` words falls within one passage.
    """

    def __init__(
        self, items: Sequence[tuple[int, bytes, bytes]], config: ContaminationConfig
    ):
        self.rule = config
        self.item_ids = [item_id for item_id, _, _ in items]
        words = WordBatch([plain(part) for _, *parts in items for part in parts])
        self.hashes = words.hashes()
        self.bounds = words.bounds
        part_idx, windows = _sliding_windows(
            words, config.entry_words, config.entry_words - config.run_words + 1
        )
        question_lengths, answer_lengths = words.counts.reshape(-1, 2).T
        can_leak = np.column_stack(
            [
                question_lengths + answer_lengths >= config.min_words,
                answer_lengths >= config.run_words,
            ]
        ).ravel()[part_idx]
        self.entry_items, entries = (
            part_idx[can_leak] // 2,
            np.append(self.hashes, np.uint64(NO_WORD))[windows[can_leak]],
        )
        self.index = (
            Bm25Index(entries, config.score_share, config.run_words)
            if len(entries)
            else None
        )

    def leaks(self, texts: Sequence[bytes]) -> list[list[tuple]]:
        """Return a list for each text with one ``LEAK_SCHEMA`` tuple per leaked item."""
        leaks = [[] for _ in texts]
        if self.index is None:
            return leaks
        words = WordBatch([plain(text) for text in texts])
        hashes = words.hashes()
        candidates = defaultdict(list)
        passage_to_text, windows = _sliding_windows(
            words, 2 * self.rule.entry_words, self.rule.entry_words
        )
        for passage, entry, score in self.index.search(
            np.append(self.index.terms(hashes), np.int32(NO_TERM))[windows]
        ):
            candidates[passage_to_text[passage], self.entry_items[entry]].append(
                (windows[passage, 0], score)
            )

        for (text_idx, item_idx), hits in sorted(candidates.items()):
            starts, scores = zip(*hits)
            item_start, answer_start, item_stop = self.bounds[
                2 * item_idx : 2 * item_idx + 3
            ]
            context_start = max(
                words.bounds[text_idx], min(starts) - (item_stop - item_start)
            )
            context_stop = min(
                words.bounds[text_idx + 1],
                max(starts) + windows.shape[1] + (item_stop - item_start),
            )
            parts = (
                self.hashes[item_start:answer_start],
                self.hashes[answer_start:item_stop],
                hashes[context_start:context_stop],
            )
            if overlaps := self._verified(*(part.tolist() for part in parts)):
                leaks[text_idx].append(
                    (self.item_ids[item_idx], max(scores), *overlaps)
                )
        return leaks

    def _verified(
        self, question: list, answer: list, context: list
    ) -> tuple[float | None, float | None] | None:
        config = self.rule
        question_matches, answer_matches = (
            _count_matched_words(part, context, min(config.gram_words, len(part)))
            for part in (question, answer)
        )
        meets_thresholds = (
            question_matches >= max(1, config.min_overlap * len(question))
            and question_matches + answer_matches >= config.min_words
        )
        run_candidates = (
            part
            for part, n in ((question, question_matches), (answer, answer_matches))
            if n >= config.run_words
        )
        if meets_thresholds or any(
            _count_matched_words(part, context, config.run_words)
            for part in run_candidates
        ):
            return question_matches / len(question) if question else None, (
                answer_matches / len(answer) if answer else None
            )
        return None


def plain(text: bytes) -> bytes:
    """Apply NFKC normalization and case folding, and replace non-alphanumeric characters with spaces."""
    if not text.isascii():
        folded = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
        text = UNSPACED_SCRIPTS.sub(
            r" \g<0> ", NON_ASCII_PUNCTUATION.sub(" ", folded)
        ).encode()
    return text.translate(ASCII_NORMALIZATION_TABLE)


def _sliding_windows(
    words: WordBatch, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cover each text with sliding windows and return each window's text index and word indices, padded with -1."""
    max_starts = np.maximum(words.counts - width, 0)
    text_idx, window_idx = ragged_indices(-(-max_starts // stride) + (words.counts > 0))
    windows = (
        words.bounds[text_idx] + np.minimum(window_idx * stride, max_starts[text_idx])
    )[:, None] + np.arange(width)
    windows[windows >= words.bounds[text_idx + 1, None]] = -1
    return text_idx, windows


def _count_matched_words(part: list, context: list, n: int) -> int:
    """Count the words in ``part`` covered by n-grams that also occur in ``context``."""

    def iter_ngrams(words: list) -> Iterator[tuple]:
        return zip(*(words[offset:] for offset in range(n)))

    context_ngrams = set(iter_ngrams(context))
    return len(
        {
            start + offset
            for start, ngram in enumerate(iter_ngrams(part))
            if ngram in context_ngrams
            for offset in range(n)
        }
    )
