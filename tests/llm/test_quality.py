"""Tests for quality counts against a Python reference, and for the calibration's false rejection bound."""

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from quintet.llm import queries
from quintet.llm.quality.binomial import lower_tail_p_value
from quintet.llm.quality.calibration import Calibration
from quintet.llm.quality.signals import (
    COUNT_COLUMNS,
    DEFAULT_THRESHOLDS,
    with_quality_counts,
)
from tests.compare import assert_rows_equal
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_words,
    read_table_columns,
)

BASE_COLUMNS = ["doc_id", *COUNT_COLUMNS[:5], "base_failed"]
LABELS_SCHEMA = "doc_id bigint, quality int"
SYMBOL_ONLY_LIMITS = {"symbols": DEFAULT_THRESHOLDS["symbols"]}


def expected_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    freq = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if freq[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return doc_id, *counts, n_repeated, len(words) < 50 or 2 * n_repeated > len(words)


def make_counts_df(df, severity):
    """Add quality counts where the only defect is a symbol ratio of ``severity`` times the default threshold."""
    n_symbols = F.round(severity * 1e6 * DEFAULT_THRESHOLDS["symbols"])
    return df.withColumns(
        {
            "n_symbols": n_symbols,
            "word_chars": lit(1_000_000),
            "base_failed": lit(False),
        }
    )


def test_counts_match_reference_on_edge_case_repetitive_and_long_texts(table):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a a a",
        "a a a a",
        "a b c\n\n\n a b c\na b c\n<#> &",
        " ".join(random_words(0, 150_000, 90)),
    ]
    docs = table(
        [(None, text, "mine") for text in texts], f"{DOCS_SCHEMA}, n_words string"
    )
    assert_rows_equal(
        with_quality_counts(docs).select(BASE_COLUMNS),
        [expected_base_counts(None, text) for text in texts],
    )


def test_lower_tail_p_value_matches_exact_binomial_cdf(table):
    def binomial_cdf(k: int, n: int) -> float:
        return float(
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        )

    cases = [(0, 1), (0, 59), (1, 21), (3, 200), (21, 500), (170, 4000), (380, 8000)]
    p_value = lower_tail_p_value(col("k"), col("n"), 0.05)
    actual = table([*cases, (0, 0), (9, 10)], "k bigint, n bigint").select("*", p_value)
    assert_rows_equal(
        actual,
        [(*case, binomial_cdf(*case)) for case in cases] + [(0, 0, 1.0), (9, 10, 1.0)],
    )


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    """Good documents have uniform severity in [0, 1]; enough bad ones overlap them to make a cutoff worthwhile."""
    df = spark.range(120_000).select(
        col("id").alias("doc_id"), (col("id") % 100).alias("lang")
    )
    is_good = col("doc_id") < 40_000
    uniform = pmod(xxhash64("doc_id"), lit(10_000)) / 10_000
    docs = make_counts_df(df, when(is_good, uniform).otherwise(0.4 + 0.6 * uniform))
    labels = df.select("doc_id", is_good.cast("int").alias("quality"))
    cutoffs = Calibration.fit(
        docs, labels, most_false_rejection=0.25, limits=SYMBOL_ONLY_LIMITS
    ).cutoffs.toPandas()
    assert len(cutoffs) == 100 and (cutoffs.p_value <= 0.05 / 100).all()
    false_rejection_rates = 1 - cutoffs.cutoff
    assert false_rejection_rates.max() <= 0.25 and false_rejection_rates.median() > 0.1


def test_cutoffs_are_fitted_per_stratum_and_skipped_with_too_few_labels(table):
    def make_stratum(
        name: str | None, first_id: int, n_good: int, base_severity: float
    ) -> list[tuple]:
        return [
            (
                first_id + n,
                name,
                base_severity if n < n_good else 3 * base_severity,
                "mine",
            )
            for n in range(n_good + 10)
        ]

    rows = (
        make_stratum("plain", 0, 200, 0.5)
        + make_stratum(None, 1000, 200, 2.0)
        + make_stratum("rare", 2000, 20, 0.5)
    )
    docs = make_counts_df(
        table(
            rows + rows[-15:] * 9,
            "doc_id bigint, lang string, flaw double, kept string",
        ),
        col("flaw"),
    )
    labels = [
        (doc_id, int(severity in (0.5, 2.0))) for doc_id, _, severity, _ in rows
    ] * 2 + [(0, 0), (1, None), (None, 1)]
    result = Calibration.fit(
        docs, table(labels, LABELS_SCHEMA), limits=SYMBOL_ONLY_LIMITS
    ).judge(docs)
    assert result.count() == docs.count()
    expected = [
        ("plain", 0.5, True),
        ("plain", 1.5, False),
        (None, 2.0, True),
        (None, 6.0, False),
    ]
    assert_rows_equal(
        result.select("lang", "flaw", "kept").distinct(),
        [*expected, ("rare", 0.5, True), ("rare", 1.5, True)],
    )


@pytest.mark.parametrize("texts", [[], ["short", " ".join(random_words(0, 60))]])
def test_only_base_rules_apply_without_labels(table, texts):
    docs = with_quality_counts(
        table(
            [(n, text, "xx") for n, text in enumerate(texts)],
            f"{DOCS_SCHEMA}, lang string",
        )
    )
    result = Calibration.fit(docs, table([], LABELS_SCHEMA)).judge(docs)
    assert_rows_equal(
        result.select("doc_id", "kept"), [(0, False), (1, True)][: len(texts)]
    )


def test_quality_query_matches_reference_and_labels_without_python_udfs(
    spark, data_dir, stored_plans
):
    result = queries.quality_verdicts(spark, data_dir)
    assert_rows_equal(
        result.select(BASE_COLUMNS),
        [
            expected_base_counts(*row)
            for row in read_table_columns(data_dir, "documents", "doc_id", "text")
        ],
    )
    labels = dict(read_table_columns(data_dir, "labels", "doc_id", "quality"))
    calibrated_rows = result.where("NOT base_failed AND cutoff IS NOT NULL").collect()
    assert (
        np.mean([row.kept for row in calibrated_rows if labels.get(row.doc_id) == 1])
        > 0.98
    )
    assert (
        np.mean([row.kept for row in calibrated_rows if labels.get(row.doc_id) == 0])
        < 0.1
    )
    assert stored_plans and not re.search("Python|Arrow|Pandas", " ".join(stored_plans))
