"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quintet.llm import queries
from quintet.llm.bpe.codec import Codec
from quintet.llm.bpe.merge_trees import (
    EMPTY_TOKEN,
    Merges,
    RankSegmentTrees,
    apply_merges,
)
from quintet.llm.bpe.tokenize import decode, encode, encode_and_decode
from tests.compare import assert_rows_equal
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, read_table_columns

CODEC = queries.standard_codec()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|end",
    "aaa",
    "12",
    "é",
    "?!",
]


def expected_ids(text: str | None) -> bytes:
    return np.array(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_and_round_trips(texts):
    encoded = CODEC.encode([text.encode() for text in texts])
    assert encoded == list(map(expected_ids, texts))
    assert CODEC.decode(encoded) == texts


def test_unicode_character_classes_match_reference():
    """Unassigned code points are skipped because each regex engine uses its own, newer Unicode version."""
    characters = [
        c
        for c in map(chr, range(0x40000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"{c}'s" for c in characters[start : start + 512])
        for start in range(0, len(characters), 512)
    ]
    assert CODEC.encode([text.encode() for text in texts]) == list(
        map(expected_ids, texts)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 50_300) | st.integers(94, 255)))
def test_decode_matches_reference(ids):
    assert CODEC.decode([np.array(ids, "<u4").tobytes()]) == [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
    ]


def test_segment_trees_return_leftmost_min_rank_after_each_update():
    rng = np.random.default_rng(0)
    ranks = rng.integers(0, 5, (6, 16))
    tree_indices = np.arange(6)
    trees = RankSegmentTrees(ranks)
    for positions, values in zip(
        rng.integers(0, 16, (100, 6)), rng.integers(0, 9, (100, 6))
    ):
        ranks[tree_indices, positions] = values
        trees.update(tree_indices, positions, values)
        np.testing.assert_array_equal(
            trees.lowest(tree_indices), (ranks.min(axis=1), ranks.argmin(axis=1))
        )


def test_merges_apply_by_rank_then_left_to_right():
    merges = Merges.of([(2, 3, 23), (1, 1, 11), (1, 2, 12)])
    merged = apply_merges(
        np.array([[1, 1, 1, EMPTY_TOKEN], [1, 2, 3, EMPTY_TOKEN]]), merges
    )
    assert merged.tolist() == [
        [11, EMPTY_TOKEN, 1, EMPTY_TOKEN],
        [1, 23, EMPTY_TOKEN, EMPTY_TOKEN],
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Codec.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trips_edge_case_duplicate_and_long_rows(table):
    texts = [*EDGE_CASE_TEXTS, "one", "Many words follow. " * 200_000]
    docs = table(
        [(None, text, "mine") for text in texts], f"{DOCS_SCHEMA}, n_tokens string"
    )
    expected = [
        (None, text, len(ids) // 4, ids, text or "")
        for text, ids in zip(texts, map(expected_ids, texts))
    ]
    assert_rows_equal(decode(encode(docs, CODEC), CODEC), expected)
    assert_rows_equal(decode(table([(None,)], "token_ids binary"), CODEC), [(None, "")])
    assert encode_and_decode(table([], DOCS_SCHEMA), CODEC).isEmpty()


def test_token_digests_match_reference_on_standard_documents(spark, data_dir):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_table_columns(data_dir, "documents", "doc_id", "text")
        for ids in [expected_ids(text)]
    ]
    assert_rows_equal(queries.token_digests(spark, data_dir), expected)
