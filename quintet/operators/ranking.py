"""Ranks, row numbers and running totals that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    first,
    isnull,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from quintet.workspace import materialize

RANGE_PARTITION_COL = "_slice"
TOP_K_SHARDS = 64

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    k: int,
    order: SortOrder,
    by: Sequence[str] = (),
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order``, with a 1-based rank in ``rank_col``.

    Spark limits each input partition to ``k`` rows per group before the shuffle, which keeps skewed groups small. This
    only applies up to ``windowGroupLimitThreshold``; for larger ``k``, groups are sharded and limited per shard first.
    """

    def limit_per_group(candidates_df: DataFrame, group_cols: SortOrder) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*order)
        return candidates_df.withColumn(rank_col, row_number().over(window)).filter(
            col(rank_col) <= k
        )

    if not by:
        return limit_per_group(df.orderBy(*order).limit(k), by)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, [*by, pmod(xxhash64(*df.columns), lit(TOP_K_SHARDS))]
        ).drop(rank_col)
    return limit_per_group(df, by)


def range_partition(
    df: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition into evenly sized ranges of ``(by, order)``, with ordered partition IDs in ``RANGE_PARTITION_COL``.

    Range boundaries vary between evaluations, so materialize the result if it is read more than once.
    """
    return df.repartitionByRange(*by, *order).withColumn(
        RANGE_PARTITION_COL, spark_partition_id()
    )


def with_running_totals(
    df: DataFrame, value_cols: Sequence[str], order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_running``, the group's cumulative sum including the current row, and ``<column>_total``.

    Each range partition of a group is summed independently, starting from an offset row with the preceding partitions'
    total. ``order`` should be unique within a group, since rows with equal sort keys cannot be split across partitions.
    """
    partitioned_df = materialize(range_partition(df, order, by))
    group_window = Window.partitionBy(*by).orderBy(RANGE_PARTITION_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*by, RANGE_PARTITION_COL)
        .agg(*(F.sum(column).alias(column) for column in value_cols))
        .select(
            *by,
            RANGE_PARTITION_COL,
            lit(True).alias("_carried"),
            *(
                F.sum(column).over(preceding_window).alias(column)
                for column in value_cols
            ),
            *(
                F.sum(column).over(total_window).alias(f"{column}_total")
                for column in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*by, RANGE_PARTITION_COL)
        .orderBy(asc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        .select(
            *df.columns,
            "_carried",
            *(
                F.sum(column).over(running_window).alias(f"{column}_running")
                for column in value_cols
            ),
            *(
                first(f"{column}_total").over(running_window).alias(f"{column}_total")
                for column in value_cols
            ),
        )
        .filter(isnull("_carried"))
        .drop("_carried")
    )


def numbered(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), output_col: str = "row_no"
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, for groups of any size."""
    running_counts_df = with_running_totals(
        df.withColumn("_one", lit(1)), ["_one"], order, by
    )
    return running_counts_df.select(*df.columns, col("_one_running").alias(output_col))


def with_ordinal_rank(
    df: DataFrame, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add the row number from ``numbered`` as the integer rank column ``place``."""
    return numbered(df, order, by, "place").withColumn(
        "place", col("place").cast("int")
    )


def rank_with_ties(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of ``column`` with its rank, ``place``: 1 plus the number of higher-valued rows."""
    running_counts_df = with_running_totals(
        df.groupBy(column).count(), ["count"], [desc(column)]
    )
    return running_counts_df.select(
        column, (col("count_running") - col("count") + 1).alias("place")
    )
