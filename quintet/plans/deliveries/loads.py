"""Schemas and loaders for incoming CSV files, which arrive as a table of ``file_path`` and ``body``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import LongType

from quintet.functions.parsing import strict_cast
from quintet.functions.text import polarity_label
from quintet.sources.csv_files import ParsedLines, parse_by_header, parse_by_position
from quintet.sources.store import VersionedTable

RATING_SCHEMA = "user_id bigint not null, movie_id bigint not null, rating double, rated_at bigint not null"
POST_SCHEMA = "polarity string, post_id string, posted string, topic string, author string, post_text string"
PASSENGER_SCHEMA = (
    "passenger_id bigint not null, survived int, pclass int, full_name string, sex string, age double, "
    "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
)
# Header names that differ from their column's name by more than case.
PASSENGER_HEADER_RENAMES = {"PassengerId": "passenger_id", "Name": "full_name"}


def filter_by_folder(files: DataFrame, folder: str) -> DataFrame:
    """Return the files under ``folder``."""
    return files.filter(col("file_path").startswith(f"{folder}/"))


def parse_ratings(files: DataFrame) -> ParsedLines:
    """Parse rating files, which have a header row. Only ``rating`` is nullable."""
    return parse_by_position(files, RATING_SCHEMA, header=True)


def parse_posts(files: DataFrame) -> ParsedLines:
    """Parse headerless files of labelled posts into ``post_id``, a binary ``label`` and ``post_text``."""
    valid, invalid = parse_by_position(files, POST_SCHEMA, header=False)
    post_id = strict_cast(col("post_id"), LongType()).alias("post_id")
    return ParsedLines(
        valid.select(
            "file_path", post_id, polarity_label("polarity").alias("label"), "post_text"
        ),
        invalid,
    )


def parse_passengers(files: DataFrame) -> ParsedLines:
    """Parse passenger files into a common schema. The columns and their order may vary between files."""
    return parse_by_header(files, PASSENGER_SCHEMA, PASSENGER_HEADER_RENAMES)


def write_parsed_lines(lines: ParsedLines, out_dir: str) -> DataFrame:
    """Overwrite the ``rows`` table with valid lines and ``quarantine`` with invalid ones, then read back ``rows``."""
    spark = lines.good.sparkSession
    VersionedTable(spark, f"{out_dir}/quarantine").replace(lines.bad)
    return VersionedTable(spark, f"{out_dir}/rows").replace(lines.good)
