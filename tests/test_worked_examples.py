"""Tests that check queries against hand-calculated results on small synthetic datasets."""

import math

import pytest
from pyspark.sql.functions import col

from quintet.catalog import discover_queries
from quintet.functions.numbers import millions_label, range_label
from quintet.functions.parsing import parse_json_object
from tests.compare import assert_rows_equal
from tests.files import notebook, write_table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs the named query on them."""

    def run_query(query_name: str, **tables: list[tuple]):
        for name, rows in tables.items():
            write_table(tmp_path / f"{name}.parquet", name, rows)
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def passengers(*rows: tuple) -> list[tuple]:
    """Build rows for female third-class passengers from ``(survived, age, fare)`` tuples."""
    return [
        (n, survived, 3, "", "female", age, 0, 0, "T", fare, None, "S")
        for n, (survived, age, fare) in enumerate(rows)
    ]


def notebooks(*contents: list[str]) -> list[tuple]:
    return [
        (f"owner{n}/repo/a.ipynb", None, notebook(*lines), None)
        for n, lines in enumerate(contents)
    ]


def posts(*rows: tuple) -> list[tuple]:
    return [
        (post_id, polarity, "", None, "author", text)
        for post_id, polarity, text in rows
    ]


def test_correlated_libraries_are_grouped_transitively(run):
    """Of 20 notebooks, 5 import a and b, and 5 import b and c: corr(a, b) = corr(b, c) = 0.58, but corr(a, c) = -0.33."""
    files = notebooks(
        *[["import a, b"]] * 5,
        *[["import b, c"]] * 5,
        *[["import d"]] * 6,
        *[["import rare"]] * 4,
    )
    expected = [("a", 5, "a", 3), ("b", 10, "a", 3), ("c", 5, "a", 3), ("d", 6, "d", 1)]
    assert_rows_equal(run("library_groups", repo_files=files), expected)


def test_duplicate_notebooks_with_many_imports_avoid_pairwise_expansion(run):
    files = notebooks(
        *[[f"import m{n:05}" for n in range(30_000)]] * 5, ["import other"]
    )
    assert_rows_equal(
        run("library_groups", repo_files=files).drop("library").distinct(),
        [(5, "m00000", 30_000)],
    )


def test_extracts_first_file_reference_per_line(run):
    files = notebooks(
        [
            "read('Train.CSV', 'b.csv')",
            "read('Train.CSV')",
            'open("dir/x.txt")',
            "a |.json| b",
        ]
    )
    expected = [
        ("'Train.CSV'", "Train.CSV", "CSV", "train"),
        ("|.json|", "|.json|", "json|", "|"),
    ]
    assert_rows_equal(
        run("file_references", repo_files=files).drop("file_path"), expected
    )


def test_histogram_derives_bins_from_interquartile_range(run):
    """The eight fares have quartiles 1.75 and 5.25, giving a target bin width of 3.5 and ceil(12 / 3.5) = 4 bins."""
    result_df = run(
        "fare_histogram",
        passengers=passengers(
            *((0, None, fare) for fare in (0, 1, 2, 3, 4, 5, 6, 12, None))
        ),
    )
    expected = [
        (0, 0.0, 3.0, 3, 3 / 24),
        (1, 3.0, 6.0, 3, 3 / 24),
        (2, 6.0, 9.0, 1, 1 / 24),
        (3, 9.0, 12.0, 1, 1 / 24),
    ]
    assert_rows_equal(result_df.filter("series = 'raw'").drop("series"), expected)


def test_kernel_density_extends_three_bandwidths_beyond_fare_range(run):
    bandwidth = math.sqrt(2) * 2**-0.2
    density = (math.exp(-4.5) + math.exp(-((3 + 2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    result_df = run(
        "fare_kernel_density", passengers=passengers((0, None, 1), (0, None, 3))
    )
    expected = [
        ("raw", 0, 1 - 3 * bandwidth, density),
        ("raw", 99, 3 + 3 * bandwidth, density),
    ]
    assert_rows_equal(
        result_df.filter("series = 'raw' AND point_no IN (0, 99)"), expected
    )


def test_leaderboard_averages_only_folds_with_both_classes(run):
    scores = [
        ("a", 0, 1, 0.9),
        ("a", 0, 0, 0.1),
        ("a", 1, 1, 0.5),
        ("a", 1, 0, 0.5),
        ("a", 1, 0, 0.7),
    ]
    scores += [("b", 0, 1, 0.6), ("b", 0, 0, 0.2), ("b", 1, 1, 0.1), ("c", 0, 1, None)]
    expected = [
        ("b", 1, 1.0, 1.0, 1.0, 1),
        ("a", 2, 0.625, 0.25, 1.0, 2),
        ("c", 0, None, None, None, 3),
    ]
    assert_rows_equal(
        run(
            "cv_leaderboard",
            experiment_scores=[(n, *row) for n, row in enumerate(scores)],
        ),
        expected,
    )


def test_type_inference_ignores_rows_with_wrong_field_count(run):
    files = [
        ("ratings/a.csv", 'a,b,c,d\r\n-1,2,"3",\n4,5.5, 6,\nx,y\n'),
        ("posts/b.csv", "a\n1\n"),
    ]
    expected = [
        (1, "a", 2, "integer"),
        (2, "b", 2, "decimal"),
        (3, "c", 2, "string"),
        (4, "d", 0, "string"),
    ]
    assert_rows_equal(
        run("csv_type_inference", csv_files=files).drop("file_path"), expected
    )


def test_correlations_use_pairwise_complete_rows(run):
    result_df = run(
        "passenger_correlations",
        passengers=passengers((0, 1, 1), (1, 2, 3), (None, 3, 2), (1, None, 3)),
    )
    expected = [
        ("age", "fare", 3, 0.5),
        ("age", "survived", 2, 1.0),
        ("fare", "survived", 3, 1.0),
    ]
    assert_rows_equal(result_df.dropna(), expected)


def test_sentiment_roc_curve_has_one_point_per_distinct_probability(run):
    """With add-one smoothing, each word of the two training posts doubles or halves the odds."""
    rows = posts(
        (1, "4", "good"),
        (2, "0", "bad"),
        (10, "4", "good good"),
        (20, "0", "good"),
        (30, "4", "good"),
        (40, "0", "bad"),
    )
    expected = [
        (0.8, 1, 0, 0.5, 0.0),
        (0.666667, 2, 1, 1.0, 0.5),
        (0.333333, 2, 2, 1.0, 1.0),
    ]
    assert_rows_equal(run("sentiment_roc_curve", labeled_posts=rows), expected)
    curves_df = run("featurizer_roc_curves", stop_words=[("the",)])
    assert_rows_equal(
        curves_df.filter("NOT (drop_stop OR bigrams OR hashed OR idf)").select(
            curves_df.columns[4:]
        ),
        expected,
    )
    assert curves_df.filter("tpr = 1 AND fpr = 1").count() == 16


def test_featurizer_search_lists_all_combinations_when_holdout_is_empty(run):
    result_df = run(
        "sentiment_featurizer_search",
        labeled_posts=posts((1, "4", "good")),
        stop_words=[("the",)],
    )
    assert_rows_equal(
        result_df.select("auc", "place"), [(None, rank) for rank in range(1, 17)]
    )


def test_chart_labels(run, table):
    chart_df = run(
        "survival_age_chart",
        passengers=passengers((1, 10, 1), (0, 3, 1), (0, 0.5, 1), (1, 70, 1)),
    )
    assert_rows_equal(
        chart_df.dropna(),
        [("female", 0, "1-10", 1, "33.3%"), ("female", 60, "61+", 1, "100.0%")],
    )
    top_genres_df = run(
        "most_rated_genres",
        movies=[(1, "A", "x|y"), (2, "B", "y")],
        ratings=[(1, 1, 3.0, 0), (1, 2, 3.0, 0)],
    )
    assert_rows_equal(top_genres_df, [(1, "y", 2, "0.0M"), (2, "x", 1, "0.0M")])
    labels_df = table([(2_450_000, 6)], "n int, only int").select(
        millions_label(col("n")), range_label(*[col("only")] * 2)
    )
    assert_rows_equal(labels_df, [("2.5M", "6")])


def test_parse_json_object_rejects_trailing_content_and_injected_sentinels(table):
    # All inputs except the first are intentionally malformed.
    texts = [
        '{"a":1}',
        '{"a":2},{"_closed":true}] junk',
        '{"a":3},{"_closed":"0"}]',
        '{"a":4} junk',
        '{"a":5},{"b":',
    ]
    parsed_df = table([(text,) for text in texts], "text string").select(
        parse_json_object(col("text"), "a: int")["a"].alias("a")
    )
    assert_rows_equal(parsed_df.dropna(), [(1,)])
