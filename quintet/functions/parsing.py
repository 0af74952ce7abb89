"""Strict parsers for CSV lines, numbers and JSON in string columns. Malformed input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    split,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from quintet.functions.arrays import let

INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

# One CSV field, quoted (inner quotes doubled) or unquoted. Possessive quantifiers avoid stack overflow on long fields.
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that downstream filters reuse; Spark would otherwise re-parse per filter."""
    return explode(array(value))


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of unquoted, untrimmed fields. Return null if a quote is unclosed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({CSV_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, transform(raw_fields, _unquote)
    )


def _unquote(raw: Column) -> Column:
    inner = substring(raw, 2, length(raw) - 2)
    return when(raw.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(raw)


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a field to a string or number; null if empty, or if a number is out of range or not in plain notation."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    number = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), number)
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``fields``, such as ``"a: variant, b: string"``, from ``text``; null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array with a
    closing sentinel, and is valid only if the parser reads the sentinel as the second and last element. The sentinel
    is a hash of the text, so the text itself cannot contain it.
    """
    digest = F.hex(xxhash64(text))
    wrapped = concat(lit("["), text, lit(',{"_closed":"'), digest, lit('"}]'))
    parsed = from_json(
        wrapped, f"array<struct<{fields}, _closed: string>>", STRICT_JSON_OPTIONS
    )

    def extract_single_object(items: Column) -> Column:
        return when(
            (array_size(items) == 2) & (get(items, 1)["_closed"] == digest),
            get(items, 0),
        )

    return let(parsed, extract_single_object)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return a variant's value if it is a JSON number, otherwise null. Quoted numbers are treated as strings."""
    return to_json(value).try_cast("double")
