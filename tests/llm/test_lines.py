"""Tests for near-duplicate line removal against a brute-force pairwise Jaccard comparison."""

import re
from collections import defaultdict

import pytest

from quintet.llm import queries
from quintet.llm.lines.removal import remove_repeated_lines
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    numbered,
    random_words,
    read_table_columns,
)


def brute_force(docs: list[tuple], threshold_percent: int) -> list[tuple]:
    seen_by_size, results = defaultdict(set), []

    def is_duplicate(line: str) -> bool:
        words = frozenset(line.encode().split())
        candidate_sizes = [
            size
            for size in seen_by_size
            if 100 * min(size, len(words)) >= threshold_percent * max(size, len(words))
        ]
        overlaps = (
            (len(words & candidate), size)
            for size in candidate_sizes
            for candidate in seen_by_size[size]
        )
        has_match = bool(words) and any(
            100 * overlap >= threshold_percent * (len(words) + size - overlap)
            for overlap, size in overlaps
        )
        seen_by_size[len(words)].add(words)
        return has_match

    for doc_id, text in sorted(docs):
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if not is_duplicate(line)]
        results.append(
            (
                doc_id,
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize(("percent", "block_lines"), [(90, 3), (70, 1024)])
def test_removal_matches_brute_force_across_line_lengths(
    table, stored_plans, percent, block_lines
):
    def make_variant(size: int, seed: int) -> str:
        return " ".join(
            apply_random_edits(
                random_words(size, size, 3000),
                seed,
                seed * (size + 8) * (100 - percent) // 900,
                3000,
            )
        )

    sizes = [*range(1, 45), *range(70, 90, 3), 150, 160, 170, 330]
    texts = [
        "\n".join(make_variant(size, seed) for size in sizes[offset::3])
        for seed in range(12)
        for offset in range(3)
    ]
    texts += [
        " ".join(apply_random_edits(random_words(0, 20_000), seed, 500))
        for seed in range(2)
    ]
    docs = numbered(
        [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "b a\n\n \na  b a\r\n\nA b\n"]
    )
    actual = remove_repeated_lines(table(docs, DOCS_SCHEMA), percent, block_lines)
    assert_rows_equal(
        actual.select("doc_id", "n_removed", "text"), brute_force(docs, percent)
    )
    assert stored_plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(stored_plans)
    )


def test_preserves_extra_columns_and_handles_duplicate_and_null_ids(table):
    rows = [
        (1, "a\nb", "p"),
        (1, "a\nb", "p"),
        (2, "c\nb\nc", "q"),
        (2, "a", "q"),
        (3, "b", None),
        (None, "a", "r"),
    ]
    actual = remove_repeated_lines(
        table(rows, f"{DOCS_SCHEMA}, line_no string").selectExpr(
            "*", "'mine' AS n_removed"
        )
    )
    assert_rows_equal(
        actual,
        [
            (1, "a\nb", "p", 0, []),
            (2, "c", "q", 2, [1, 2]),
            (3, "", None, 1, [0]),
            (None, "a", "r", 0, []),
        ],
    )
    assert remove_repeated_lines(table([], DOCS_SCHEMA)).isEmpty()


def test_removal_matches_brute_force_on_standard_documents_without_broadcast(
    spark, data_dir, as_if_large
):
    small_data_dir = data_dir.replace("sf0.01", "sf0.001")
    expected = brute_force(
        read_table_columns(small_data_dir, "documents", "doc_id", "text"), 90
    )
    assert_rows_equal(queries.repeated_lines(spark, small_data_dir), expected)
