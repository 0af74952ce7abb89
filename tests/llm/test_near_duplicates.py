"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from quintet.llm import queries
from quintet.llm.neardup import grouping
from quintet.llm.neardup.grouping import drop_near_duplicates, group_near_duplicates
from quintet.llm.neardup.sketches import MinHashConfig
from quintet.llm.sql import NEAR_DUPLICATES_SQL
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    numbered,
    random_words,
    run_sql,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def jaccard(left: set, right: set) -> float:
    return len(left & right) / max(1, len(left | right))


def brute_force(docs: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if (
            roots[left] != roots[right]
            and jaccard(shingle_sets[left], shingle_sets[right]) >= 0.75
        ):
            low, high = sorted([roots[left], roots[right]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


@pytest.fixture(scope="module")
def tangle() -> list[tuple]:
    """Variants near the similarity threshold, pairs at and just below it, a transitive chain, and edge-case texts."""
    chain = random_words(2, 400)
    at_threshold = random_words(3, 44)
    below = random_words(4, 45)
    words = [
        apply_random_edits(random_words(1, 120), seed, seed % 6) for seed in range(120)
    ]
    words += [chain[start : start + 100] for start in range(0, 300, 10)]
    words += [
        at_threshold,
        at_threshold[:34],
        below,
        below[:34],
        random_words(5, 30_000),
        apply_random_edits(random_words(5, 30_000), 0, 300),
    ]
    return numbered(
        [
            *map(" ".join, words),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "ONE",
            "Two  Words",
            "two words",
            "école",
            "École",
        ]
    )


def test_groups_match_brute_force_when_buckets_are_split_into_blocks(table, tangle):
    assert_rows_equal(
        group_near_duplicates(table(tangle, DOCS_SCHEMA), block_seats=8),
        brute_force(tangle),
    )


def test_groups_match_brute_force_when_initial_blocks_yield_no_edges(
    table, tangle, monkeypatch
):
    own_blocks = grouping._own_blocks
    monkeypatch.setattr(
        grouping,
        "_own_blocks",
        lambda members, block_size: own_blocks(
            members.filter("bucket_seats <= 8"), block_size
        ),
    )
    assert_rows_equal(
        group_near_duplicates(table(tangle[:120], DOCS_SCHEMA), block_seats=8),
        brute_force(tangle[:120]),
    )


def test_odd_sketches_estimate_high_similarity_and_reject_low_similarity():
    config = MinHashConfig()
    base = random_words(0, 1000)
    texts = [
        " ".join(apply_random_edits(base, seed, n_edits))
        for seed, n_edits in enumerate([0] + [5] * 20 + [28] * 20 + [150] * 20)
    ]
    sketches = np.array(
        [
            np.frombuffer(s, np.uint64)
            for s in config.summarise([t.encode() for t in texts])[-1]
        ]
    )
    hamming_distances = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    errors = np.abs(
        config.estimate(hamming_distances)
        - [jaccard(shingles(text), shingles(texts[0])) for text in texts]
    )
    assert errors[0] == 0 and errors[1:21].mean() < 0.02 and errors[21:41].mean() < 0.04
    assert config.is_plausible(hamming_distances).tolist() == [True] * 41 + [False] * 20


def test_keeps_one_row_per_group_with_all_columns_without_broadcast(table, as_if_large):
    text = " ".join(random_words(0, 50))
    rows = [
        (2, text, "b"),
        (1, text, "a"),
        (1, text, "a"),
        (3, text + " more", "c"),
        (None, text, "d"),
        (4, None, None),
    ]
    deduplicated = drop_near_duplicates(table(rows, f"{DOCS_SCHEMA}, kept string"))
    assert_rows_equal(
        deduplicated, [(1, text, "a"), (None, text, "d"), (4, None, None)]
    )


def test_empty_input_returns_no_groups(table):
    assert group_near_duplicates(table([], DOCS_SCHEMA)).isEmpty()


def test_near_duplicates_query_matches_reference_sql(spark, data_dir):
    assert_rows_equal(
        queries.near_duplicates(spark, data_dir),
        to_sorted_rows(run_sql(NEAR_DUPLICATES_SQL, data_dir)),
    )
