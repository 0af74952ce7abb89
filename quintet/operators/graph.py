"""Connected components of a graph of any size and diameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from quintet.workspace import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edges ``(a, b)``, identified by one of its nodes.

    In each step, every node picks the minimum of itself and its neighbours as its representative, and the graph is
    contracted accordingly. Odd steps use a new random ordering. This removes a constant fraction of the nodes, so even
    a long chain takes O(log n) steps (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Even steps order by node id, which contracts all edges to a group's smallest node at once.

    Edges of high-degree nodes are aggregated before the shuffle, and adaptive execution can split the skewed joins.
    """
    remaining_edges = materialize_as_table(edges.select("a", "b"))
    mappings = []
    while not remaining_edges.isEmpty():
        mappings.append(
            materialize_as_table(
                _select_representatives(remaining_edges, step=len(mappings))
            )
        )
        remaining_edges = materialize_as_table(
            _contract_edges(remaining_edges, mappings[-1])
        )

    components = (mappings.pop() if mappings else remaining_edges).toDF(
        "node", "component"
    )
    for mapping in reversed(mappings):
        components = mapping.join(
            components.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        priority = xxhash64(lit(step), node_col) if step % 2 else lit(0)
        return struct(priority.alias("turn"), F.col(node_col).alias("node"))

    min_key = least(sort_key("a"), sort_key("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_key.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for col in ("a", "b"):
        edges = (
            edges.join(mapping.withColumnRenamed("node", col), col)
            .drop(col)
            .withColumnRenamed("leader", col)
        )
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
