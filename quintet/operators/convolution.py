"""Extract features from integer signals using a bank of convolution kernels and max pooling."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, posexplode
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

SUMMARY_COLUMNS = ("pooled_max", "pooled_sum", "checksum")
SIGNALS_PER_BATCH = 256


def convolve_and_pool(
    signals: DataFrame,
    length: int,
    kernels: Sequence[Sequence[int]],
    pool_width: int = 2,
    flattened: bool = False,
) -> DataFrame:
    """Replace each row's ``signal`` with its max-pooled convolutions with ``kernels``, in exact integer arithmetic.

    Signals are treated as zero-padded to ``length``; outputs over the padding are zero and need not be computed.
    By default, returns one row per ``kernel_no`` with the maximum, sum and position-weighted sum of the pooled values.
    With ``flattened``, returns one row per signal with all values in ``pooled``, ordered by position and then by kernel.
    """
    weights = np.asarray(kernels)
    if weights.ndim != 2 or weights.dtype.kind != "i":
        raise ValueError("The kernels must be equally long lists of integers.")
    kernel_width = weights.shape[1]
    n_pooled = (length - kernel_width + 1) // pool_width
    output_cols = ("pooled",) if flattened else SUMMARY_COLUMNS

    def extract_features(signal: np.ndarray) -> tuple[np.ndarray, ...]:
        n_needed = min(n_pooled, len(signal) // pool_width + 2)
        padded = np.zeros(n_needed * pool_width + kernel_width - 1, np.int64)
        padded[: len(signal)] = signal[: len(padded)]
        windows = np.lib.stride_tricks.sliding_window_view(padded, kernel_width)
        pooled = np.maximum.reduce(
            [weights @ windows[offset::pool_width].T for offset in range(pool_width)]
        )
        if flattened:
            return (
                np.pad(pooled.T.ravel(), (0, (n_pooled - n_needed) * len(weights))),
            )
        return (
            pooled.max(axis=1),
            pooled.sum(axis=1),
            pooled @ np.arange(1, pooled.shape[1] + 1),
        )

    def convolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SIGNALS_PER_BATCH):
                rows = batch.slice(start, SIGNALS_PER_BATCH)
                columns = zip(
                    *(
                        extract_features(signal.values.to_numpy())
                        for signal in rows["signal"]
                    )
                )
                rows = rows.drop_columns("signal")
                for name, column in zip(output_cols, columns):
                    rows = rows.append_column(
                        name, pa.array(column, pa.list_(pa.int64()))
                    )
                yield rows

    keys = signals.drop("signal").schema
    schema = StructType(
        [*keys, *(StructField(name, ArrayType(LongType())) for name in output_cols)]
    )
    result = signals.mapInArrow(convolve, schema)
    if flattened:
        return result
    per_kernel = result.select(
        *keys.names,
        posexplode(arrays_zip(*SUMMARY_COLUMNS)).alias("kernel_no", "summary")
    )
    return per_kernel.select(*keys.names, "kernel_no", "summary.*")
