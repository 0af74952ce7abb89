"""Tests for physical plan properties that matter only at scale and cannot be verified from query results."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from quintet.catalog import discover_queries
from quintet.operators.joins import join_lookup
from quintet.operators.ranking import top_k


@pytest.fixture
def plan_of(spark, data_dir, capsys, monkeypatch):
    """Return a function that captures a query's final plan, plus intermediate plans if ``all_stages`` is set.

    Queries are planned as if their input already had a split for every core.
    """
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)

    def patch_action(action: str) -> None:
        def explain_and_run(df, *args):
            df.explain("formatted")
            return original_action(df, *args)

        original_action = getattr(type(spark.range(0)), action)
        monkeypatch.setattr(type(spark.range(0)), action, explain_and_run)

    def capture_plan(query, all_stages: bool = False) -> str:
        for action in ("checkpoint", "collect", "toArrow") if all_stages else ():
            patch_action(action)
        (
            discover_queries()[query](spark, data_dir)
            if isinstance(query, str)
            else query
        ).explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name", ["recommend_films", "title_match", "passenger_features", "import_report"]
)
def test_plans_have_no_nested_loop_joins_or_python_udfs(plan_of, name):
    plans = plan_of(name, all_stages=True)
    assert plans.count("== Physical Plan ==") > 2 and not re.search(
        "NestedLoop|Cartesian|Python|InArrow", plans
    )


@pytest.mark.parametrize(
    "name",
    [
        "post_tf_idf",
        "post_hashed_counts",
        "sentiment_holdout_scores",
        "notebook_imports",
    ],
)
def test_row_wise_jobs_do_not_shuffle(plan_of, name):
    assert not re.search(r"\bExchange", plan_of(name))


def test_scan_prunes_unused_columns(plan_of):
    assert re.findall("ReadSchema: (.*)", plan_of("survival_by_class_and_sex")) == [
        "struct<survived:int,pclass:int,sex:string>"
    ]


def test_neighbour_filter_is_pushed_down_to_ratings_scan(plan_of):
    assert re.search(r"PushedFilters: .*In\(user_id", plan_of("recommend_films"))


def test_json_payload_is_parsed_once_despite_downstream_filters(plan_of):
    assert plan_of("sentiment_by_area").count("from_json(") == 1


def test_top_k_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100, numPartitions=4).withColumn("key", col("id") % 2)
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(top_k(df, 3, ["id"], by=["key"]))
    )


def test_large_join_distributes_hot_key_across_partitions(spark, as_if_large):
    facts_df = spark.range(4000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    joined_df = join_lookup(facts_df, spark.range(4000).toDF("key"), "key")
    rows_per_partition = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 4000 and max(rows_per_partition) < 1000
