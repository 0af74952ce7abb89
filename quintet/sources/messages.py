"""Parse live feed messages from the JSON ``payload`` column of each delivery."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from quintet.functions.parsing import (
    evaluate_once,
    json_integer,
    json_number,
    parse_json_object,
    json_string,
)

# Variants preserve each value's JSON type, so the number 5 is not coerced to a string, nor "5" to a number.
MESSAGE_SCHEMA = (
    "id: variant, ts_ms: variant, text: variant, lon: variant, lat: variant"
)


class BoundingBox(NamedTuple):
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def holds_message(self) -> Column:
        """Return whether ``lon`` and ``lat`` are inside the box. As a filter, this drops rows where either is null."""
        return col("lon").between(self.west, self.east) & col("lat").between(
            self.south, self.north
        )


# New York City.
DEFAULT_BOUNDING_BOX = BoundingBox(
    west=-74.1687, south=40.5722, east=-73.8062, north=40.9467
)


def with_message_fields(deliveries: DataFrame) -> DataFrame:
    """Add ``message_id``, ``ts_ms``, ``text``, ``lon`` and ``lat``; each is null if missing or of the wrong type."""
    message = col("_message")
    return deliveries.withColumn(
        "_message", evaluate_once(parse_json_object(col("payload"), MESSAGE_SCHEMA))
    ).select(
        *deliveries.columns,
        json_integer(message["id"]).alias("message_id"),
        json_integer(message["ts_ms"]).alias("ts_ms"),
        json_string(message["text"]).alias("text"),
        json_number(message["lon"]).alias("lon"),
        json_number(message["lat"]).alias("lat"),
    )


def parse_messages(deliveries: DataFrame, area: BoundingBox | None = None) -> DataFrame:
    """Parse deliveries and keep JSON objects with a string ``text`` field, optionally filtered to ``area``."""
    messages = with_message_fields(deliveries).filter(isnotnull("text"))
    return messages if area is None else messages.filter(area.holds_message())
