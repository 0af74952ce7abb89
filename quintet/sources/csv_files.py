"""Read and write CSV files, and parse raw CSV content stored in a ``(file_path, body)`` table."""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from quintet.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_csv_line,
    evaluate_once,
    strict_cast,
)
from quintet.sources.store import VersionedTable
from quintet.workspace import materialize

# With these options any string round-trips unchanged, except that an empty string is read back as null.
EXPORT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class ParsedLines(NamedTuple):
    """Valid typed rows (``good``) and rejected lines (``bad``) with their file, line number, raw text and error."""

    good: DataFrame
    bad: DataFrame


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, header: bool = True
) -> DataFrame:
    """Read CSV files, applying ``schema`` by position or inferring it if omitted. Fails on malformed lines."""
    return spark.read.csv(
        path,
        schema,
        header=header,
        inferSchema=schema is None,
        escape='"',
        mode="FAILFAST",
    )


def read_csv_by_name(
    spark: SparkSession, path: str, schema: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read well-formed CSV files with a common header, applying ``schema`` by name. Missing columns are null.

    Header names are renamed using ``column_mapping``; unmapped names are lowercased.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', mode="FAILFAST", enforceSchema=False
    )
    source_columns = {
        column_mapping.get(name, name.lower()): raw_df[name] for name in raw_df.columns
    }
    return raw_df.select(
        *(
            source_columns.get(c.name, lit(None)).cast(c.dataType).alias(c.name)
            for c in StructType.fromDDL(schema)
        )
    )


def csv_export_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> VersionedTable:
    """Return a versioned output table stored as CSV files with headers."""
    return VersionedTable(spark, path, schema, format="csv", options=EXPORT_OPTIONS)


def split_into_lines(files: DataFrame) -> DataFrame:
    """Explode each ``body`` into non-empty lines, with a 1-based ``line_no``, the raw ``line`` and its ``fields``."""
    return (
        files.select("*", posexplode(split("body", r"\r?\n")).alias("line_no", "line"))
        .drop("body")
        .filter(col("line") != "")
        .withColumn("line_no", col("line_no") + 1)
        .withColumn("fields", evaluate_once(parse_csv_line(col("line"))))
    )


def parse_header(body: Column) -> Column:
    """Parse the first line of ``body`` into an array of fields."""
    return parse_csv_line(get(split(body, r"\r?\n", 2), 0))


def parse_by_position(files: DataFrame, schema: str, header: bool) -> ParsedLines:
    """Parse CSV content into typed rows, matching fields to ``schema`` by position.

    A line is valid if it has one field per column, its numeric fields parse, and no ``not null`` column is empty.
    """
    target_schema = StructType.fromDDL(schema)
    files_with_layout = files.select(
        "file_path", "body", lit(len(target_schema)).alias("width")
    )
    lines = split_into_lines(files_with_layout).filter(col("line_no") > int(header))
    return _validate_lines(
        lines, target_schema, [lit(position) for position in range(len(target_schema))]
    )


def parse_by_header(
    files: DataFrame, schema: str, column_mapping: Mapping[str, str]
) -> ParsedLines:
    """Parse like ``parse_by_position``, but resolve column names and positions from each file's header.

    Header names are renamed using ``column_mapping``; unmapped names are lowercased. Positions are computed once per
    file and carried on each of its lines, so mixed layouts need neither a join nor a separate pass per layout.
    """
    target_schema = StructType.fromDDL(schema)

    def normalize_name(name: Column) -> Column:
        return coalesce(
            *(when(name == old, new) for old, new in column_mapping.items()),
            lower(name)
        )

    files_with_header = files.withColumn(
        "names", evaluate_once(transform(parse_header(col("body")), normalize_name))
    )
    positions = array(
        *(
            (array_position("names", name) - 1).cast("int")
            for name in target_schema.names
        )
    )
    files_with_layout = files_with_header.select(
        "file_path",
        "body",
        array_size("names").alias("width"),
        positions.alias("positions"),
    )
    lines = split_into_lines(files_with_layout).filter(col("line_no") > 1)
    return _validate_lines(
        lines,
        target_schema,
        [get("positions", index) for index in range(len(target_schema))],
    )


def _validate_lines(
    lines: DataFrame, schema: StructType, positions: list[Column]
) -> ParsedLines:
    raw_values = [get("fields", position) for position in positions]
    typed_values = [
        strict_cast(raw, field.dataType).alias(field.name)
        for raw, field in zip(raw_values, schema)
    ]
    validity_checks = [
        isnotnull(field.name) | (lit(field.nullable) & (coalesce(raw, lit("")) == ""))
        for raw, field in zip(raw_values, schema)
    ]
    rejection_reason = (
        when(isnull("fields"), "unbalanced quotes")
        .when(~array_size("fields").eqNullSafe(col("width")), "wrong number of fields")
        .when(~reduce(and_, validity_checks), "missing or malformed value")
    )
    validated = materialize(
        lines.select("*", *typed_values)
        .withColumn("problem", rejection_reason)
        .withColumn("line", when(isnotnull("problem"), col("line")))
        .select("file_path", "line_no", "line", "problem", *schema.names)
    )
    return ParsedLines(
        good=validated.filter(isnull("problem")).select("file_path", *schema.names),
        bad=validated.filter(isnotnull("problem")).select(
            "file_path", "line_no", "line", "problem"
        ),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Count non-empty values and infer the narrowest type (integer, decimal or string) per file and column.

    Lines whose field count differs from the header's are ignored. Columns with no values default to string.
    """
    files_with_header = files.filter(col("body") != "").withColumn(
        "names", evaluate_once(parse_header(col("body")))
    )
    values = (
        split_into_lines(files_with_header)
        .filter((col("line_no") > 1) & (array_size("fields") == array_size("names")))
        .select("file_path", "names", posexplode("fields").alias("position", "value"))
        .filter(col("value") != "")
        .select(
            "file_path",
            "position",
            get("names", "position").alias("column_name"),
            "value",
        )
    )
    header_columns = files_with_header.select(
        "file_path", posexplode("names").alias("position", "column_name")
    )
    inferred_type = (
        when(bool_and(col("value").rlike(INTEGER_PATTERN)), "integer")
        .when(bool_and(col("value").rlike(DECIMAL_PATTERN)), "decimal")
        .otherwise("string")
    )
    return (
        values.unionByName(header_columns, allowMissingColumns=True)
        .groupBy("file_path", (col("position") + 1).alias("column_no"), "column_name")
        .agg(count("value").alias("n_values"), inferred_type.alias("inferred"))
    )
