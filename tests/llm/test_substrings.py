"""Tests for substring deduplication against a brute-force sliding-window reference."""

from quintet.llm import queries
from quintet.llm.sql import REPEATED_SPANS_SQL
from quintet.llm.substrings import edges
from quintet.llm.substrings.removal import remove_repeated_spans
from quintet.llm.substrings.unitigs import compact_edges, verify_passages
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    numbered,
    random_words,
    run_sql,
)

PASSAGES_SCHEMA = (
    "doc_id bigint, start int, n_edges int, source_id bigint, source_start int"
)


def brute_force(docs: list[tuple], k: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + k]) for start in range(len(words) - k + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(k)
        }
        results[doc_id] = (
            len(words),
            len(removed),
            [word for pos, word in enumerate(words) if pos not in removed],
        )
        seen.update(windows)
    return results


def test_removal_matches_brute_force_on_graph_with_branches_and_cycles(
    table, monkeypatch
):
    monkeypatch.setattr(edges, "SLICE_BYTES", 2000)
    words = [random_words(seed, 60, vocabulary=5) for seed in range(40)] + [
        apply_random_edits(random_words(0, 700), s, s % 9) for s in range(30)
    ]
    words += [
        ["again"] * 30,
        ["again"] * 9,
        ["alone"] * 30,
        random_words(1, 40_000),
        apply_random_edits(random_words(1, 40_000), 0, 50),
    ]
    docs = numbered([*map(" ".join, words), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    rows = remove_repeated_spans(table(docs, DOCS_SCHEMA), window_words=5).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_removed, row.kept_text.encode().split())
        for row in rows
    }
    assert actual == brute_force(docs, 5)


def test_path_compaction_stops_at_branches(table):
    docs = table(
        [(1, "a b c d e f g"), (2, "a b c d e f g"), (3, "x c d e y")], DOCS_SCHEMA
    )
    unitigs = [(2, 0, 2, 1, 0), (2, 2, 2, 1, 2), (2, 4, 2, 1, 4), (3, 1, 2, 1, 2)]
    assert_rows_equal(compact_edges(edges.find_repeated_edges(docs, 2)), unitigs)


def test_hash_collisions_cause_no_false_positives_or_negatives(table):
    docs = table(
        [(1, "a b c"), (2, "x y z"), (3, "x  y\nz"), (4, "a b c")], DOCS_SCHEMA
    )
    colliding_passages = table(
        [(doc_id, 0, 1, 1, 0) for doc_id in (2, 3, 4)], PASSAGES_SCHEMA
    )
    assert_rows_equal(
        verify_passages(colliding_passages, docs, 3), [(3, 0, 3, 2), (4, 0, 3, 1)]
    )


def test_preserves_whitespace_and_extra_columns_and_handles_duplicate_and_null_ids(
    table,
):
    rows = [
        (1, "a b c", "p"),
        (1, "a b c", "p"),
        (2, "Hi,\n\na b c\tand  bye a b c", "q"),
        (2, "A", "q"),
        (None, "a b c", "r"),
    ]
    actual = remove_repeated_spans(
        table(rows, f"{DOCS_SCHEMA}, spans string").selectExpr(
            "*", "'mine' AS n_words"
        ),
        3,
    )
    assert {
        row.doc_id: (row.spans, row.n_words, row.removed_spans, row.kept_text)
        for row in actual.collect()
    } == {
        1: ("p", 3, [], "a b c"),
        2: ("q", 9, [(1, 4), (6, 9)], "Hi,\n\nand  bye "),
        None: ("r", 3, [], "a b c"),
    }
    assert remove_repeated_spans(table([], DOCS_SCHEMA)).isEmpty()


def test_repeated_spans_query_matches_reference_sql(spark, data_dir):
    assert_rows_equal(
        queries.repeated_spans(spark, data_dir),
        to_sorted_rows(run_sql(REPEATED_SPANS_SQL, data_dir)),
    )
