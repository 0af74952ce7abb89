"""Tests for shared corpus helpers: word splitting, sampling, materialization and boosted trees."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quintet.llm.arrays import batch_slices_by_weight
from quintet.llm.boosting import BoostedTrees
from quintet.llm.corpus import (
    SHUFFLE_CLEANUP_SETTING,
    bounded_sample,
    deduplicate_by_id,
    materialize,
)
from quintet.llm.words import WordBatch
from tests.compare import assert_rows_equal, to_sorted_rows


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0 \t\n\v\f\r\x1c\u00a0é", max_size=40).map(str.encode), min_size=1
    )
)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = WordBatch(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_batch_slices_cover_input_without_splitting_elements():
    assert batch_slices_by_weight(np.array([3, 3, 50, 0, 1]), 5) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert batch_slices_by_weight(np.array([], int), 5) == []


def test_deduplicate_keeps_one_row_per_non_null_id(table):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, None, 4),
        (2, None, 4),
        (None, "x", 5),
        (None, "x", 5),
        (3, "", 6),
    ]
    deduplicated = deduplicate_by_id(table(rows, "doc_id bigint, text string, row int"))
    assert_rows_equal(
        deduplicated,
        [(1, "b", 2), (2, None, 4), (None, "x", 5), (None, "x", 5), (3, "", 6)],
    )


def test_sample_is_bounded_deterministic_and_handles_all_duplicates(spark):
    numbers = spark.range(5000)
    assert len(to_sorted_rows(bounded_sample(numbers, "id", 20))) == 20
    assert to_sorted_rows(bounded_sample(numbers, "id", 20)) == to_sorted_rows(
        bounded_sample(numbers.repartition(3), "id", 20)
    )
    assert to_sorted_rows(
        bounded_sample(numbers.selectExpr("'same' AS text"), "text", 2)
    ) == [("same",)]


def test_materialize_restores_session_config(spark):
    assert materialize(spark.range(9).repartition(2)).count() == 9
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_boosted_trees_learn_xor_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    model = BoostedTrees.fit(features[:4000], labels[:4000], n_trees=30, depth=4)
    assert ((model.margins(features[4000:]) > 0) == labels[4000:]).mean() > 0.95
    assert (
        not BoostedTrees.fit(features[:0], labels[:0], n_trees=2, depth=2)
        .margins(features)
        .any()
    )
