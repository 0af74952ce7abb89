"""Tests for the generic operators, forcing the code paths used for large, skewed data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import desc, greatest, least, row_number

from quintet.functions.numbers import band, percent_label
from quintet.operators.cooccurrence import find_correlated_pairs
from quintet.operators.distributions import histogram_from_edges
from quintet.operators.graph import connected_components
from quintet.operators.imputation import GroupMedians, column_medians, column_mode
from quintet.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, join_lookup
from quintet.operators.metrics import approx_auc, binary_metrics
from quintet.operators.quantiles import quantiles
from quintet.operators.ranking import numbered, top_k
from quintet.operators.substring import contains_join
from tests.brute_force import area_under_curve
from tests.compare import assert_rows_equal, to_sorted_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def facts(table):
    """Return a skewed fact table: half the rows have key 0 (many are duplicates), and some have a null key."""
    rows = (
        [(0, n % 7) for n in range(200)]
        + [(n % 40, n) for n in range(190)]
        + [(None, n) for n in range(10)]
    )
    return table(rows, "key int, amount int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, table, as_if_large, how):
    lookup_df = table(
        [(0, "hot"), (0, "hot again"), (1, "cold"), (99, "unused"), (None, "none")],
        "key int, note string",
    )
    joined_df = join_lookup(facts, lookup_df, "key", how)
    assert_rows_equal(joined_df, to_sorted_rows(facts.join(lookup_df, "key", how)))


def test_lookup_size_accounts_for_string_and_array_lengths(table, configure):
    configure({BROADCAST_LIMIT_SETTING: "1000"})
    assert Lookup.of(
        table([("short", [1])], "text string, numbers array<int>")
    ).is_small
    assert not Lookup.of(
        table([("long" * 500, None)], "text string, numbers array<int>")
    ).is_small
    assert not Lookup.of(
        table([(None, [1] * 500)], "text string, numbers array<int>")
    ).is_small


def test_numbering_across_partitions_matches_row_number(facts, as_if_large):
    order_by = [desc("amount")]
    expected_df = facts.withColumn(
        "row_no", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_rows_equal(
        numbered(facts, order_by, by=["key"]), to_sorted_rows(expected_df)
    )


def test_sharded_top_k_matches_unsharded_top_k(facts, configure):
    expected = to_sorted_rows(top_k(facts, 3, [desc("amount")], by=["key"]))
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "2"})
    assert_rows_equal(top_k(facts, 3, [desc("amount")], by=["key"]), expected)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.integers(-9, 9).map(float) | st.floats(1, 1e6), min_size=1),
        min_size=5,
        max_size=9,
    )
)
def test_quantiles_match_numpy(table, as_if_large, groups):
    probabilities = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    df = table(
        [(g, x) for g, values in enumerate(groups) for x in [*values, None]],
        "g int, x double",
    )
    expected = [
        (g, *np.quantile(values, list(probabilities.values())).tolist())
        for g, values in enumerate(groups)
    ]
    assert_rows_equal(quantiles(df, "x", probabilities, by=["g"]), expected, 1e-6)


@HYPOTHESIS_SETTINGS
@given(
    st.sets(st.text("ab.🙂\n", max_size=14), min_size=20),
    st.sets(st.text("ab.🙂\n", max_size=5), min_size=10),
)
def test_contains_join_returns_each_matching_pair_once(table, texts, needles):
    joined_df = contains_join(
        table(zip(texts), "text string"),
        "text",
        table(zip(needles), "needle string"),
        "needle",
    )
    assert_rows_equal(
        joined_df,
        [(text, needle) for text in texts for needle in needles if needle in text],
    )


def test_auc_handles_tied_and_tightly_clustered_scores(table, as_if_large):
    rng = np.random.default_rng(1)
    labels = (rng.random(9000) < 0.1).astype(int)
    signal = rng.normal(labels)
    scores = {
        "smooth": signal,
        "tied": signal.round(),
        "crowded": 1 - 1e-9 * np.exp(-signal),
        "constant": signal * 0,
    }
    rows = [
        (name, int(y), float(x))
        for name, values in scores.items()
        for y, x in zip(labels, values)
    ]
    scores_df = table(
        [*rows, ("one class", 1, 0.5), ("one class", 0, None)],
        "name string, label int, score double",
    )
    expected = {
        "one class": None,
        **{name: area_under_curve(labels, values) for name, values in scores.items()},
    }

    assert_rows_equal(
        binary_metrics(scores_df, "label", "score", ["name"]).select("name", "auc"),
        expected.items(),
    )
    estimates = approx_auc(scores_df, "label", "score", ["name"]).collect()
    assert {row.name: row.auc for row in estimates} == pytest.approx(
        expected, abs=0.001
    )
    assert {(row.positives, row.negatives) for row in estimates} == {
        (1, 0),
        (labels.sum(), 9000 - labels.sum()),
    }


def test_score_at_threshold_is_positive_only_if_inclusive(table):
    scores_df = table([(1, 0.7), (0, 0.7), (0, 0.1)], "label int, score double")
    assert binary_metrics(scores_df, "label", "score", threshold=0.7).first()[:4] == (
        0,
        0,
        1,
        2,
    )
    assert binary_metrics(
        scores_df, "label", "score", threshold=0.7, inclusive=True
    ).first()[:4] == (1, 1, 0, 1)


def test_pruning_retains_all_correlated_pairs(table):
    rng = np.random.default_rng(2)
    latent_factors = rng.random((200, 6)) < [0.03, 0.05, 0.1, 0.2, 0.4, 0.7]
    incidence = (latent_factors.repeat(5, axis=1) & (rng.random((200, 30)) < 0.6)) | (
        rng.random((200, 30)) < 0.03
    )
    incidence[:2], incidence[:, 0] = True, True
    rows = [
        (int(basket), int(item), int(incidence[:, item].sum()))
        for basket, item in np.argwhere(incidence)
    ]
    with np.errstate(invalid="ignore"):
        corr_matrix = np.corrcoef(incidence.T).round(9)
    expected = [
        (a, b, float(corr_matrix[a, b]))
        for a, b in combinations(range(30), 2)
        if corr_matrix[a, b] >= 0.3
    ]

    pairs_df = find_correlated_pairs(
        table(rows, "basket int, item int, n bigint"), 200, 0.3
    )
    assert len(expected) > 20
    assert_rows_equal(
        pairs_df.select(least("a", "b"), greatest("a", "b"), "correlation"),
        expected,
        1e-8,
    )


def test_connected_components_handles_long_chain_star_and_self_loop(table):
    edges = (
        [(n, n + 1) for n in range(3000)]
        + [(-1, -n) for n in range(2, 51)]
        + [(-99, -99), (1, 0)]
    )
    component_by_node = dict(
        connected_components(table(edges, "a int, b int")).collect()
    )
    assert all(component_by_node[a] == component_by_node[b] for a, b in edges)
    assert sorted(Counter(component_by_node.values()).values()) == [1, 50, 3001]


def test_fallback_median_is_computed_after_group_imputation(table):
    df = table(
        [("a", 10.0), ("a", None), ("a", None), ("b", 30.0), ("b", 50.0), ("c", None)],
        "g string, x double",
    )
    group_imputed_df = GroupMedians.fit(df, "x", ["g"]).fill(df)
    imputed_df = group_imputed_df.fillna(column_medians(group_imputed_df, ["x"]))
    assert_rows_equal(
        imputed_df, [("a", 10.0)] * 3 + [("b", 30.0), ("b", 50.0), ("c", 10.0)]
    )


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(table):
    df = table(
        [(value,) for value in ["b", "b", "a", "a", None, None, None]], "x string"
    )
    assert column_mode(df, "x") == "a"


def test_only_last_histogram_bin_includes_upper_edge(table):
    histogram_df = histogram_from_edges(
        table([(x,) for x in (0, 1, 21, 81, 82, None)], "x int"),
        "x",
        [1, 21, 41, 61, 81],
    )
    expected = [(1, 1, "33.3%"), (21, 1, "33.3%"), (41, 0, "0.0%"), (61, 1, "33.3%")]
    assert_rows_equal(histogram_df.select("low", "n_values", "percent_label"), expected)


def test_percent_label_rounds_half_up(table):
    df = table([(1, 16), (29, 2000), (3, 3), (0, 0)], "part bigint, whole bigint")
    assert_rows_equal(
        df.select(percent_label(df.part, df.whole)),
        [("6.3%",), ("1.5%",), ("100.0%",), (None,)],
    )


def test_band_cutoffs_are_inclusive(table):
    df = table([(0.05,), (0.5,), (0.95,), (None,)], "p double")
    banded_df = df.withColumn("band", band(df.p, 0.05, 0.95, [-1, 0, 1]))
    assert_rows_equal(banded_df, [(0.05, -1), (0.5, 0), (0.95, 1), (None, None)])
