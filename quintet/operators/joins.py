"""Join a large fact table to a lookup table that is usually small, but not guaranteed to be."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from quintet.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.quintet.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = str(128 * 1024 * 1024)
ROWS_PER_SALT_SETTING = "spark.quintet.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = str(1_000_000)
SAMPLES_PER_SALT = 100
MAX_SALTED_KEYS = 10_000
MAX_FILTER_KEYS = 256
MAX_COLLECTED_ROWS = 10_000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with measured upper bounds on its row count and uncompressed size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, most_rows: int | None = None) -> "Lookup":
        """Materialize and measure ``df``. If the upper bound ``most_rows`` is small enough, one collect does both."""
        if most_rows is None or most_rows > MAX_COLLECTED_ROWS:
            return cls.measured(materialize(df))
        arrow_table = df.toArrow()
        return cls(
            df.sparkSession.createDataFrame(arrow_table, df.schema),
            len(arrow_table),
            arrow_table.nbytes,
        )

    @classmethod
    def measured(cls, df: DataFrame) -> "Lookup":
        """Create a lookup from an already materialized DataFrame by measuring its row count and size."""
        row_bytes = sum(
            map(_variable_width_bytes, df.schema), lit(16 + 8 * len(df.columns))
        )
        return cls(df, *df.agg(count("*"), zeroifnull(F.sum(row_bytes))).collect()[0])

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
            )
        )

    def reduced_to(self, df: DataFrame) -> "Lookup":
        """Wrap a filter or projection of this lookup, reusing its measurements as upper bounds."""
        return replace(self, rows=df)

    def summarised_as(self, df: DataFrame) -> "Lookup":
        """Wrap an aggregate of this lookup.

        Reuse the bounds if this lookup can be broadcast. Otherwise measure the aggregate, which may be small enough.
        """
        return self.reduced_to(df) if self.is_small else Lookup.of(df)


def _variable_width_bytes(column: StructField) -> Column | int:
    data_type = column.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        size = octet_length(column.name)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size = 8 * array_size(column.name)
    elif isinstance(data_type, (ArrayType, MapType, StructType)):
        size = 4 * octet_length(to_json(column.name))
    else:
        return 0
    return zeroifnull(size)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``facts`` with ``lookup``, handling lookups of any size and skewed join keys in ``facts``.

    A lookup within ``spark.quintet.broadcastBytes`` is broadcast to avoid shuffling the facts. A larger one uses a
    shuffle join with the hot keys salted. A semi join with few keys becomes an ``isin`` filter, which is pushed down to
    the scan for partition pruning and row group skipping.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup join is inner, left, left_semi or left_anti, not {how}."
        )
    keys = [on] if isinstance(on, str) else list(on)
    lookup = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if not lookup.is_small:
        return salted_join(facts, lookup.rows, keys, how)
    if how == "left_semi" and len(keys) == 1 and lookup.n_rows <= MAX_FILTER_KEYS:
        return facts.filter(
            col(keys[0]).isin([key for (key,) in lookup.rows.select(keys).collect()])
        )
    return facts.join(broadcast(lookup.rows), keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``facts`` to spread it across multiple tasks.

    Each key gets roughly one salt per ``spark.quintet.rowsPerSalt`` rows, and its ``lookup`` rows are replicated once
    per salt. Estimating key frequencies takes an extra pass over a sample of the fact keys. The estimate affects only
    partitioning, never the join result.
    """
    rows_per_salt = int(
        facts.sparkSession.conf.get(ROWS_PER_SALT_SETTING, DEFAULT_ROWS_PER_SALT)
    )
    fraction = min(1.0, SAMPLES_PER_SALT / rows_per_salt)
    hot_keys = materialize(
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(ceil(count("*") / (fraction * rows_per_salt)).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    if hot_keys.isEmpty():
        return facts.join(lookup, list(keys), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    n_salts = coalesce("_salts", lit(1))
    salted_facts = add_salt(
        facts, pmod(xxhash64(spark_partition_id(), *facts.columns), n_salts)
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
