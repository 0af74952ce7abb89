"""Popularity and co-occurrence of the libraries, modules and elements that notebooks import."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    element_at,
    explode,
    greatest,
    lit,
    regexp_count,
    sequence,
    transform,
    zeroifnull,
)

from quintet.functions.code import imported_names, is_import, name_segment
from quintet.functions.numbers import quantize_score, binary_correlation, percent
from quintet.functions.paths import first_segments
from quintet.operators.cooccurrence import correlation_edges
from quintet.operators.graph import connected_components
from quintet.operators.joins import Lookup, join_lookup
from quintet.operators.profiling import approx_distinct
from quintet.operators.ranking import numbered, top_k
from quintet.operators.substring import contains_join
from quintet.plans.notebooks.corpus import select_corpus_files, extract_notebook_lines
from quintet.workspace import materialize

IMPORT_LEVELS = ("library", "module", "element")


def extract_imports(cells: DataFrame) -> DataFrame:
    """Return one row per name imported in a code cell, with its dotted name and first three segments."""
    return (
        cells.filter((col("cell_type") == "code") & is_import(col("line")))
        .select("file_path", explode(imported_names(col("line"))).alias("import_name"))
        .withColumns(
            {
                level: name_segment("import_name", index)
                for index, level in enumerate(IMPORT_LEVELS)
            }
        )
    )


def count_imports_by_depth(imports: DataFrame) -> DataFrame:
    """Count imports and distinct notebooks by depth (the number of dots in the import name)."""
    depth = regexp_count("import_name", lit(r"\.")).alias("dots")
    return imports.groupBy(depth).agg(
        count("*").alias("imports"), count_distinct("file_path").alias("notebooks")
    )


def estimate_import_usage(imports: DataFrame) -> DataFrame:
    """Return each name's exact import count and approximate distinct counts of notebooks and owners.

    Approximate counting avoids shuffling the notebook paths and owner names.
    """
    return (
        imports.unpivot("file_path", list(IMPORT_LEVELS), "level", "name")
        .filter(col("name") != "")
        .groupBy("level", "name")
        .agg(
            count("*").alias("imports"),
            approx_distinct("file_path").alias("notebooks"),
            approx_distinct(first_segments("file_path")).alias("owners"),
        )
    )


def distinct_import_usage(
    imports: DataFrame, levels: str | Sequence[str] = IMPORT_LEVELS
) -> DataFrame:
    """Return the distinct ``(file_path, level, name)`` rows.

    Null names are retained so that every notebook with an import appears at every level.
    """
    levels = [levels] if isinstance(levels, str) else list(levels)
    if not levels or not set(levels) <= set(IMPORT_LEVELS):
        raise ValueError(f"Levels are among {IMPORT_LEVELS}, not {levels}.")
    return imports.unpivot("file_path", levels, "level", "name").distinct()


def top_imports(usage: DataFrame, top: int = 20) -> DataFrame:
    """Return the ``top`` names per level of ``distinct_import_usage`` by notebook count, with the rank in ``place``."""
    counts = (
        usage.filter(col("name") != "")
        .groupBy("level", "name")
        .agg(count("*").alias("notebooks"))
    )
    return top_k(counts, top, [desc("notebooks"), "name"], by=["level"])


def top_imports_with_share(
    usage: DataFrame, corpus: DataFrame, top: int = 20
) -> DataFrame:
    """Return ``top_imports`` with each name's ``percent`` of all corpus notebooks, including unreadable ones."""
    n_notebooks = corpus.filter(col("file_path").endswith(".ipynb")).count()
    share = percent(col("notebooks"), lit(n_notebooks)).alias("percent")
    return top_imports(usage, top).select("level", "name", "notebooks", share, "place")


def incidence_matrix(
    usage: DataFrame, top: int = 20, match_substrings: bool = False
) -> DataFrame:
    """Build the notebook-by-import incidence matrix for each level.

    ``flags`` holds one 0/1 character per top import, and ``row_no`` is the notebook's position in the sorted matrix.
    With ``match_substrings``, a top import also matches longer names that contain it.
    """
    top_names = Lookup.of(top_imports(usage, top), most_rows=len(IMPORT_LEVELS) * top)
    if match_substrings:
        substrings = top_names.rows.select(
            col("level").alias("needle_level"), col("name").alias("needle")
        )
        matches = contains_join(usage, "name", substrings, "needle").filter(
            col("level") == col("needle_level")
        )
        usage = usage.union(matches.select("file_path", "level", "needle"))
    widths = top_names.summarised_as(
        top_names.rows.groupBy("level").agg(F.max("place").alias("width"))
    )
    flags = transform(
        sequence(lit(1), "width"),
        lambda rank: array_contains("places", rank).cast("int"),
    )
    matrix = join_lookup(
        _collect_ranks_per_notebook(usage, top_names), widths, "level", "left"
    ).select(
        "level", "file_path", concat_ws("", flags.cast("array<string>")).alias("flags")
    )
    return numbered(matrix, [desc("flags"), "file_path"], by=["level"])


def top_import_correlations(
    usage: DataFrame, top: int = 20, keep: int = 10
) -> DataFrame:
    """Return the long-format correlation matrix of the ``keep`` top imports with the highest total absolute correlation.

    Each notebook contributes one row of ``top`` counters per top import it uses. After that aggregation, there are at
    most ``top * top`` rows per level.
    """
    top_names = Lookup.of(top_imports(usage, top), most_rows=len(IMPORT_LEVELS) * top)
    # Rank 0 is a sentinel added to every notebook, so its counters hold the totals.
    cooccurrences = (
        _collect_ranks_per_notebook(usage, top_names)
        .select("level", "places", explode(array_append("places", 0)).alias("place_a"))
        .groupBy("level", "place_a")
        .agg(
            count("*").alias("files_a"),
            array(
                *(
                    count_if(array_contains("places", rank))
                    for rank in range(1, top + 1)
                )
            ).alias("counters"),
        )
        .withColumn("n_notebooks", F.max("files_a").over(Window.partitionBy("level")))
    )
    row_lookup = top_names.reduced_to(
        top_names.rows.selectExpr("level", "place AS place_a", "name AS name_a")
    )
    column_lookup = top_names.reduced_to(
        top_names.rows.toDF("level", "name_b", "files_b", "place_b")
    )
    counts = map(col, ("files_both", "files_a", "files_b", "n_notebooks"))
    matrix = (
        join_lookup(
            join_lookup(cooccurrences, row_lookup, ["level", "place_a"]),
            column_lookup,
            "level",
        )
        .withColumn("files_both", element_at("counters", col("place_b")))
        .withColumn("correlation", binary_correlation(*counts))
    )
    for side in ("a", "b"):
        name_col = f"name_{side}"
        strength_col = f"strength_{side}"
        total = zeroifnull(
            F.sum(F.abs("correlation")).over(Window.partitionBy("level", name_col))
        )
        rank_window = Window.partitionBy("level").orderBy(
            quantize_score(strength_col, 9).desc(), name_col
        )
        matrix = matrix.withColumn(strength_col, total).withColumn(
            f"rank_{side}", dense_rank().over(rank_window)
        )
    return matrix.filter(greatest("rank_a", "rank_b") <= keep).select(
        "level",
        "name_a",
        "name_b",
        "files_a",
        "files_both",
        "strength_a",
        "correlation",
    )


def report_import_correlations(
    files: DataFrame | str,
    levels: str | Sequence[str] = IMPORT_LEVELS,
    top: int = 20,
    keep: int = 10,
) -> DataFrame:
    """Run ``top_import_correlations`` at one or more levels on the corpus from a file table or directory tree."""
    imports = extract_imports(extract_notebook_lines(select_corpus_files(files)))
    return top_import_correlations(
        materialize(distinct_import_usage(imports, levels)), top, keep
    )


def _collect_ranks_per_notebook(usage: DataFrame, top_names: Lookup) -> DataFrame:
    ranked_usage = join_lookup(usage, top_names, ["level", "name"], "left")
    return ranked_usage.groupBy("level", "file_path").agg(
        collect_set("place").alias("places")
    )


def cluster_libraries(
    imports: DataFrame, min_notebooks: int = 5, threshold: float = 0.3
) -> DataFrame:
    """Cluster libraries into the connected components of their correlation graph.

    Nodes are libraries used by at least ``min_notebooks`` notebooks; ``threshold`` is the correlation cutoff for edges.
    """
    usage = materialize(
        imports.select(
            col("file_path").alias("basket"), col("library").alias("item")
        ).distinct()
    )
    counts = usage.filter(col("item") != "").groupBy("item").agg(count("*").alias("n"))
    frequent = Lookup.of(counts.filter(col("n") >= min_notebooks))
    edges = correlation_edges(
        join_lookup(usage, frequent, "item"),
        usage.select("basket").distinct().count(),
        threshold,
    )
    libraries = materialize(
        frequent.rows.toDF("node", "notebooks")
        .join(connected_components(edges), "node", "left")
        .select(
            col("node").alias("library"),
            "notebooks",
            coalesce("component", "node").alias("component"),
        )
    )
    groups = libraries.groupBy("component").agg(
        F.min("library").alias("group_name"), count("*").alias("group_size")
    )
    return join_lookup(libraries, groups, "component").drop("component")
