"""Corpus table schemas and DataFrame helpers shared across operators."""

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    regexp_replace,
    replace,
    split,
    struct,
    when,
    xxhash64,
)

from quintet.operators.joins import Lookup
from quintet.workspace import materialize_as_table, override_conf

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
RARE_SPACES = "\t\v\f\r"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/name.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared directory and have Spark clean up its shuffle files.

    Disk usage then depends on the largest step rather than all steps, and executor loss recomputes at most one step.
    """
    with override_conf(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize_as_table(rows)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each ``doc_id``. All rows with a null id are kept.

    The duplicate check scans only the id column, and the input is returned unchanged if ids are unique.
    """
    ids = docs.select("doc_id").dropna()
    duplicate_ids = (
        ids.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicates = docs.join(duplicate_ids, "doc_id", "left_semi")
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(max_by(struct("*"), struct("text")).alias("row"))
        .select("row.*")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)


def non_null_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, dropping rows where either is null."""
    return docs.select(col("doc_id").cast("bigint"), "text").dropna()


def attach(
    large_df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] = "doc_id",
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup table to a much larger one, using a shuffle hash join to avoid sorting the large side."""
    return large_df.join(lookup_df.hint("shuffle_hash"), on, how)


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize and measure a lookup table. Hint a broadcast join if it is small, otherwise a shuffle hash join."""
    lookup = Lookup.measured(materialize(lookup_df))
    return lookup.rows.hint("broadcast" if lookup.is_small else "shuffle_hash")


def bounded_sample(rows: DataFrame, column: str, most_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``most_rows`` distinct values of ``column``."""
    value_hash = xxhash64(column)
    modulus = max(1, rows.count() // (4 * most_rows))
    candidates = rows.select(column).dropna()
    while (
        modulus > 1 and candidates.filter(pmod(value_hash, lit(modulus)) == 0).isEmpty()
    ):
        modulus = max(1, modulus // 64)
    return (
        candidates.filter(pmod(value_hash, lit(modulus)) == 0)
        .distinct()
        .orderBy(value_hash)
        .limit(most_rows)
    )


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace other than line feeds with spaces. A substring check skips the regex for most texts."""
    has_rare_spaces = reduce(or_, map(text.contains, RARE_SPACES))
    return when(
        has_rare_spaces, regexp_replace(text, f"[{RARE_SPACES}]", " ")
    ).otherwise(text)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a single character is much cheaper than on a regex."""
    return array_remove(
        split(replace(normalize_whitespace(text), lit("\n"), lit(" ")), " "), ""
    )
