"""Find strongly correlated item pairs from basket co-occurrence, for any number of items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    xxhash64,
    zeroifnull,
)

from quintet.functions.numbers import quantize_score, binary_correlation
from quintet.operators.joins import Lookup, join_lookup
from quintet.workspace import materialize

ROUND_DECIMALS = 9


def correlation_edges(
    basket_items: DataFrame, n_baskets: int, threshold: float
) -> DataFrame:
    """Return a reduced set of edges ``(a, b)`` with the same connected components as ``find_correlated_pairs``.

    Items with identical basket sets, such as those in copies of one huge basket, correlate perfectly with each other
    and equally with every other item. To avoid generating a clique, each such group is linked to its smallest item,
    and only that representative takes part in the pair search.
    """
    non_constant = basket_items.filter(col("n") < n_baskets)
    digests = [
        bit_xor(xxhash64(lit(seed), "basket")).alias(f"digest_{seed}")
        for seed in range(2)
    ]
    items = materialize(non_constant.groupBy("item", "n").agg(*digests))
    signature_cols = items.columns[1:]
    groups = Lookup.of(items.groupBy(signature_cols).agg(F.min("item").alias("a")))
    duplicate_edges = (
        join_lookup(items, groups, signature_cols)
        .select("a", col("item").alias("b"))
        .filter("a != b")
    )
    representatives = groups.reduced_to(groups.rows.select(col("a").alias("item")))
    pairs = find_correlated_pairs(
        join_lookup(non_constant, representatives, "item", "left_semi"),
        n_baskets,
        threshold,
    )
    return duplicate_edges.union(pairs.select("a", "b"))


def find_correlated_pairs(
    basket_items: DataFrame, n_baskets: int, threshold: float
) -> DataFrame:
    """Return all item pairs ``(a, b)`` whose binary ``correlation`` over ``n_baskets`` is at least ``threshold``.

    ``basket_items`` has one row per ``basket`` and ``item``, with the item's basket count in ``n``. Two bounds prune
    most candidates while keeping the result exact:

    - Frequency filter: items with very different frequencies cannot reach the threshold, so they are never paired.
    - Prefix filter: a qualifying pair shares at least the fraction ``threshold`` of the rarer item's baskets, so
      candidate generation can skip fewer baskets than that. Each item skips its largest baskets, which produce the
      most pairs, and checks them only for its few remaining candidates.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )

    def correlation(overlap: Column) -> Column:
        return quantize_score(
            binary_correlation(overlap, col("n_a"), col("n_b"), lit(n_baskets)),
            ROUND_DECIMALS,
        )

    flagged = Lookup.of(
        _flag_largest_baskets(basket_items.select("basket", "item", "n"), threshold)
    )
    items_a = flagged.rows.withColumnsRenamed({"item": "a", "n": "n_a"})
    items_b = flagged.reduced_to(
        flagged.rows.select("basket", col("item").alias("b"), col("n").alias("n_b"))
    )
    pair_cols = ["a", "b", "n_a", "n_b"]
    candidates = Lookup.of(
        join_lookup(items_a.filter(~col("is_left_out")), items_b, "basket")
        .filter(
            (col("n_a") < col("n_b"))
            | ((col("n_a") == col("n_b")) & (col("a") < col("b")))
        )
        .filter(correlation(col("n_a")) >= threshold)
        .groupBy(*pair_cols, "n_left_out")
        .agg(count("*").alias("both"))
        .filter(correlation(col("both") + col("n_left_out")) >= threshold)
        .drop("n_left_out")
    )
    to_verify = join_lookup(
        items_a.filter("is_left_out").select("basket", "a"), candidates, "a"
    )
    matches = join_lookup(to_verify, items_b, ["basket", "b"], "left_semi").select(
        *pair_cols, lit(1).alias("both")
    )
    return (
        candidates.rows.unionByName(matches)
        .groupBy(*pair_cols)
        .agg(correlation(F.sum("both")).alias("correlation"))
        .filter(col("correlation") >= threshold)
        .select("a", "b", "correlation")
    )


def _flag_largest_baskets(basket_items: DataFrame, threshold: float) -> DataFrame:
    """Flag each item's largest baskets, up to about half the minimum overlap that a qualifying pair needs."""
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("width"))
        .filter(col("width") > 1)
    )
    with_sizes = materialize(join_lookup(basket_items, basket_sizes, "basket"))
    min_overlap = ceil((threshold - 10.0**-ROUND_DECIMALS) * col("n"))
    cutoffs = (
        with_sizes.groupBy("item", "n", "width")
        .count()
        .withColumn(
            "so_far",
            F.sum("count").over(Window.partitionBy("item").orderBy(desc("width"))),
        )
        .filter(col("so_far") <= min_overlap / 2)
        .groupBy("item")
        .agg(F.min("width").alias("cutoff"), F.max("so_far").alias("n_left_out"))
    )
    return join_lookup(with_sizes, cutoffs, "item", "left").select(
        *basket_items.columns,
        coalesce(col("width") >= col("cutoff"), lit(False)).alias("is_left_out"),
        zeroifnull("n_left_out").alias("n_left_out"),
    )
