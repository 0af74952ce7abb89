"""Queries that run the audio jobs on the ``audio_clips`` table."""

from pyspark.sql import DataFrame, SparkSession
from quintet.sources.tables import load
from quintet.workspace import resolve_output_folder, ensure_parallelism

# 32 kernels: the first two weights range from -1 to 2, and the third is -1 or 1.
KERNEL_BANK = [(a, b, c) for c in (-1, 1) for b in range(-1, 3) for a in range(-1, 3)]


def _load_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load(spark, data_dir, "audio_clips"))
