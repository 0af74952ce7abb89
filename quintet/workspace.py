"""Helpers for materializing intermediate results and distributing work to executors."""

import atexit
import re
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8

Result = TypeVar("Result")

_settings_lock = threading.Lock()
_active_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_temp_folder(sc.master)
        )
    return sc.getCheckpointDir()


def _get_temp_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} can reach."
        )
    folder = tempfile.mkdtemp(prefix="quintet-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    return out_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so the result is cheap to reuse and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for iterative state or tall, narrow data that is far smaller in columnar form.

    A checkpoint inherits the optimizer's size estimate, and joins multiply estimates, so after many iterations the
    estimate can grow to millions of digits. Writing a table and reading it back resets the estimate to the actual size.
    """
    path = f"{get_shared_folder(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_parallelism(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan with few partitions so that expensive per-row work uses all cores.

    A scan with enough partitions, such as that of any large table, is returned without a shuffle. A streaming DataFrame
    does not expose its partition count, so pass a batch scan of the same files as ``like``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = (df if like is None else like).rdd.getNumPartitions()
    return df.repartition(parallelism) if 2 * n_partitions < parallelism else df


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool so that small stages can use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        return [
            future.result()
            for future in [
                pool.submit(inheritable_thread_target(spark)(step)) for step in steps
            ]
        ]


@contextmanager
def override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If overrides overlap, the last to exit restores the original value."""
    with _settings_lock:
        previous_values = _active_overrides.setdefault((spark, name), [])
        previous_values.append(spark.conf.get(name, None))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            if (previous := previous_values.pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous)
            if not previous_values:
                del _active_overrides[spark, name]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
