"""Arrow batch size configuration for Python workers."""

from pyspark.sql import SparkSession

from quintet.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit. Rows are never truncated.

    By default a batch grows to 64 MB, and both the JVM and the worker hold several off-heap copies of it. Spark reads
    the limit only at execution time, so it is left set for the rest of the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
