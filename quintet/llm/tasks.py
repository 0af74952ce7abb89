"""Helpers for running vectorized code inside Spark tasks, on slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quintet.batches import limit_arrow_batch_size
from quintet.llm.arrays import batch_slices_by_weight
from quintet.llm.corpus import temp_column_name

SLICE_BYTES = 1 << 20
ROWS_PER_BATCH = 8192

Columns = Sequence[Sequence]
Batches = Iterator[pa.RecordBatch]
Rows = Iterable[Sequence]


def annotate(
    rows: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema`` by calling ``func`` on lists of the ``inputs`` values, without a shuffle.

    The first input must be binary and determines the slice sizes. Only the input columns leave the JVM.
    """
    limit_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in iter_column_slices(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield _to_record_batch(func(*columns), arrow_schema).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    result_col = temp_column_name()
    rows = rows.withColumn(
        result_col, annotate_udf.asNondeterministic()(struct(*inputs))
    )
    return rows.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield batches of columns that match ``schema``."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_rows(
    rows: DataFrame,
    func: Callable[[Rows], Rows],
    schema: str,
    batch_size: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` takes a partition's rows and yields output rows."""
    return map_batches(
        rows,
        lambda batches: _rows_to_columns(func(iter_rows(batches)), batch_size),
        schema,
    )


def map_groups(
    rows: DataFrame, func: Callable[[Columns], Rows], schema: str
) -> DataFrame:
    """Group by the first column and apply ``func`` per group. Much cheaper than ``applyInArrow`` for small groups."""

    def process_groups(batches: Batches) -> Iterator[Columns]:
        return _rows_to_columns(
            (row for group in groups(batches) for row in func(group)), ROWS_PER_BATCH
        )

    return map_batches(partition_by_key(rows), process_groups, schema)


def partition_by_key(rows: DataFrame) -> DataFrame:
    """Repartition and sort within partitions by the first column, as ``groups`` requires."""
    return rows.repartition(rows.columns[0]).sortWithinPartitions(rows.columns[0])


def groups(batches: Batches) -> Iterator[list[tuple]]:
    """Yield the columns of each group in a ``partition_by_key`` partition. The caller must keep group sizes bounded."""
    return (
        list(zip(*group)) for _, group in groupby(iter_rows(batches), itemgetter(0))
    )


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples."""
    for batch in batches:
        step = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def iter_column_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[list]]:
    """Yield columns as lists, in slices with about ``slice_bytes`` in the first column. Rows are never split."""
    for batch in batches:
        for row_slice in batch_slices_by_weight(
            pc.binary_length(batch.column(0)).fill_null(0).to_numpy(), slice_bytes
        ):
            yield [column[row_slice].to_pylist() for column in batch.columns]


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _rows_to_columns(rows: Rows, batch_size: int) -> Iterator[Columns]:
    return (list(zip(*batch)) for batch in batched(rows, batch_size))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, f.type) for values, f in zip(columns, schema, strict=True)],
        schema=schema,
    )
