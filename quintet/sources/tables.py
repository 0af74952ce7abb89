"""The standard input tables and their schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "taste_lists": "list_id bigint, entry_no int, needle string, rating double",
    "labeled_posts": "post_id bigint, polarity string, posted string, topic string, author string, post_text string",
    "stop_words": "word string",
    "stream_messages": "delivery_id bigint, received_at timestamp_ntz, payload string",
    "passengers": (
        "passenger_id bigint, survived int, pclass int, full_name string, sex string, age double, "
        "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
    ),
    "experiment_scores": "example_id bigint, params string, fold int, true_label int, score double",
    "csv_files": "file_path string, body string",
    "repos": (
        "full_name string, clone_url string, description string, created_at timestamp_ntz, "
        "main_language string, stars bigint"
    ),
    "repo_files": "file_path string, fetched_at timestamp_ntz, body string, fetch_error string",
    "audio_clips": "file_path string, wav_bytes binary",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or folder ``data_dir/table_name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Convert a small list, such as parameters or fitted coefficients, to a table whose size the optimizer knows."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
