"""Tests for BM25 retrieval against brute-force scoring, and for detecting exact and perturbed benchmark leaks."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from quintet.llm import queries
from quintet.llm.decontamination import bm25
from quintet.llm.decontamination.leaks import flag_contamination, parse_benchmark_items
from quintet.llm.decontamination.matching import ItemMatcher, ContaminationConfig
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_words,
    read_table_columns,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
# Synthetic benchmark items written for these tests.
TRAIN_QUESTION = "A train leaves the café at noon and covers ninety miles in two hours, so how fast does it go?"
BENCHMARK_ITEMS = [
    (1, TRAIN_QUESTION, "Forty-five miles an hour"),
    (2, "Which river runs through Bern?", "The river Aare does"),
]


def test_bm25_search_matches_brute_force(monkeypatch):
    monkeypatch.setattr(bm25, "CELLS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    entries, passages = (
        (rng.zipf(1.2, shape) % 60 + 1).astype(np.uint64)
        for shape in ((50, 8), (400, 20))
    )
    entries[::7, 5:] = bm25.NO_WORD
    index = bm25.Bm25Index(entries, score_share=0.5, run_words=6)

    term_freqs = [Counter(entry[entry != bm25.NO_WORD].tolist()) for entry in entries]
    doc_freqs = Counter(word for entry in term_freqs for word in entry)
    avg_length = np.mean([entry.total() for entry in term_freqs])

    def compute_bm25(passage: set, entry: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * entry.total() / avg_length)
        matched_freqs = [
            (doc_freqs[word], tf) for word, tf in entry.items() if word in passage
        ]
        return sum(
            math.log(1 + (50.5 - doc_freq) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
            for doc_freq, tf in matched_freqs
        )

    scores = {
        (passage_idx, entry_idx): compute_bm25(set(passage.tolist()), entry)
        for passage_idx, passage in enumerate(passages)
        for entry_idx, entry in enumerate(term_freqs)
    }
    expected = {
        pair: score
        for pair, score in scores.items()
        if score >= index.thresholds[pair[1]] * bm25.REACHED
    }
    hits = index.search(index.terms(passages.ravel()).reshape(passages.shape))
    assert 100 < len(hits) == len(expected) < len(scores) / 4
    assert {
        (passage_idx, entry_idx): score for passage_idx, entry_idx, score in hits
    } == pytest.approx(expected)


def test_detects_13_gram_but_not_12_gram_overlap_at_every_offset():
    common_words = random_words(1, 13)
    item_words = random_words(0, 30) + common_words + random_words(2, 30)
    distractors = [
        (item_id, " ".join(common_words[::-1] + random_words(item_id, 3)).encode(), b"")
        for item_id in range(10, 200)
    ]
    matcher = ItemMatcher(
        [(1, " ".join(item_words).encode(), b""), *distractors], ContaminationConfig()
    )
    for length, expected_ids in ((13, [1]), (12, [])):
        texts = [
            random_words(3, start % 37)
            + item_words[start : start + length]
            + random_words(4, 40)
            for start in range(len(item_words) - 12)
        ]
        actual = matcher.leaks([" ".join(words).encode() for words in texts])
        assert [[leak[0] for leak in leaks] for leaks in actual] == [
            expected_ids
        ] * len(texts)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_flags_perturbed_leaks_without_false_positives(table, shard_bytes):
    filler = " ".join(random_words(0, 100))
    cases = {
        f"{filler} {TRAIN_QUESTION} Forty-five miles an hour. {filler}": [
            (1, 1.0, 1.0)
        ],
        "“" + TRAIN_QUESTION.upper().replace(" ", " —\n") + "”": [(1, 1.0, 0.0)],
        TRAIN_QUESTION.replace("ninety", "eighty"): [(1, 0.95, 0.0)],
        f"{filler} " * 3000
        + "Which river runs through Bern? The river Aare does.": [(2, 1.0, 1.0)],
        f"Which river runs through Bern? {filler}": [],
        " ".join(reversed(TRAIN_QUESTION.split())): [],
    } | {text: [] for text in EDGE_CASE_TEXTS}
    docs = table(
        [(None, text, "mine") for text in cases] * 2, f"{DOCS_SCHEMA}, leaks string"
    )
    items = table(
        BENCHMARK_ITEMS * 2 + [(3, None, None), (None, "", "one")], ITEMS_SCHEMA
    )
    actual = flag_contamination(docs, items, shard_bytes=shard_bytes).collect()
    assert len(actual) == 2 * len(cases)
    for row in actual:
        assert [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ] == cases[row.text]
        assert row.contaminated == bool(cases[row.text])


def test_handles_empty_tables(table):
    assert_rows_equal(
        flag_contamination(
            table([(1, TRAIN_QUESTION)], DOCS_SCHEMA), table([], ITEMS_SCHEMA)
        ),
        [(1, TRAIN_QUESTION, [], False)],
    )
    assert flag_contamination(
        table([], DOCS_SCHEMA), table(BENCHMARK_ITEMS, ITEMS_SCHEMA)
    ).isEmpty()


def test_splits_items_into_question_and_answer(table):
    texts = ["Why? Or not?\nSo.", "Add them. Answer: 4?", "No answer here", None]
    expected = [
        (0, "Why? Or not?", "\nSo."),
        (1, "Add them. ", " 4?"),
        (2, "No answer here", ""),
        (3, None, None),
    ]
    assert_rows_equal(
        parse_benchmark_items(
            table(list(enumerate(texts)), "item_id bigint, text string")
        ),
        expected,
    )


def test_flags_standard_documents_with_13_gram_overlap(spark, data_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.casefold())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_table_columns(data_dir, "benchmark", "text")
        )
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in read_table_columns(data_dir, "documents", "doc_id", "text")
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_rows_equal(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
