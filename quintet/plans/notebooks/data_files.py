"""Extract data file references from notebooks and infer popular topics from the file names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    length,
    lower,
    substring_index,
    translate,
)

from quintet.functions.code import quoted_file_name
from quintet.operators.ranking import top_k

# File name stems that are too generic to indicate a topic.
GENERIC_STEMS = ("train", "test", "submission", "font", "int")
SHORTEST_STEM, LONGEST_STEM = 4, 14


def extract_file_references(cells: DataFrame) -> DataFrame:
    """Extract the first quoted file name on each code line, deduplicate per notebook, and parse stem and extension."""
    return (
        cells.filter(col("cell_type") == "code")
        .select("file_path", quoted_file_name("line").alias("quoted"))
        .filter(isnotnull("quoted"))
        .distinct()
        .withColumn("file_name", translate("quoted", "\"'", ""))
        .withColumn("extension", substring_index("file_name", ".", -1))
        .withColumn("stem", lower(substring_index("file_name", ".", 1)))
    )


def common_extensions(references: DataFrame, top: int = 10) -> DataFrame:
    """Return the most frequently referenced file extensions."""
    return _top_by_reference_count(references, "extension", top)


def top_file_stems(references: DataFrame, top: int = 20) -> DataFrame:
    """Return the most frequently referenced file name stems, excluding generic, very short and very long ones."""
    is_informative = length("stem").between(SHORTEST_STEM, LONGEST_STEM) & ~col(
        "stem"
    ).isin(*GENERIC_STEMS)
    return _top_by_reference_count(references.filter(is_informative), "stem", top)


def _top_by_reference_count(references: DataFrame, column: str, top: int) -> DataFrame:
    return top_k(
        references.groupBy(column).agg(count("*").alias("mentions")),
        top,
        [desc("mentions"), column],
    )
