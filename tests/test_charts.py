"""Tests for bar chart data against hand-computed values."""

from quintet.plans.charts.bars import genre_bars, size_bars, survival_bars
from quintet.sources.tables import SCHEMAS
from tests.compare import assert_rows_equal


def test_percentages_are_rounded_down_exactly_and_empty_groups_are_null(table):
    passengers = [("male", 10.0, int(n < 29)) for n in range(100)] + [
        ("female", 61.0, survived) for survived in (0, 1, 1, None)
    ]
    bars = survival_bars(
        table(passengers, "sex string, age double, survived int")
    ).drop("chart")
    assert_rows_equal(
        bars.dropna(), [(2, "male", "1 to 10", 29.0), (13, "female", "over 60", 66.0)]
    )
    assert_rows_equal(bars.select("bar_no"), [(bar_no,) for bar_no in range(1, 15)])


def test_bins_are_labelled_with_inclusive_bounds(table):
    sizes = [
        ("notebooks_per_owner", 5),
        ("notebooks_per_owner", 21),
        ("lines_per_markdown", 81),
    ]
    expected = [
        ("notebooks_per_owner", 1, "1 to 5", 1.0),
        ("notebooks_per_owner", 2, "6 to 10", 0.0),
        ("notebooks_per_owner", 3, "11 to 20", 0.0),
        ("notebooks_per_owner", 4, "over 20", 1.0),
        ("lines_per_markdown", 1, "1 to 20", 0.0),
        ("lines_per_markdown", 2, "21 to 40", 0.0),
        ("lines_per_markdown", 3, "over 40", 1.0),
    ]
    assert_rows_equal(
        size_bars(table(sizes, "measure string, size bigint")).drop("series"), expected
    )


def test_rating_counts_are_reported_in_unrounded_millions(table):
    movies = table([(1, "One", "Drama|War"), (2, "Two", "War")], SCHEMAS["movies"])
    ratings = table(
        [(1, 1, 4.0, 0), (1, 2, 4.0, 0), (2, 2, 1.0, 0)], SCHEMAS["ratings"]
    )
    assert_rows_equal(
        genre_bars(movies, ratings).drop("chart"),
        [(1, None, "war", 3e-6), (2, None, "drama", 1e-6)],
    )
