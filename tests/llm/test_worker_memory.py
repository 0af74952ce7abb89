"""Tests that Python workers process partitions in batches of a few megabytes and release memory after each task."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lpad

from quintet.llm import tasks
from quintet.llm.corpus import utf8_bytes
from quintet.llm.language.ngrams import NgramModel

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def texts(spark) -> DataFrame:
    """20 MB of synthetic text in one partition, with the session's Arrow batch size limit unset."""
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    return spark.range(2000, numPartitions=1).select(
        lpad("id", 10_000, "x").alias("text")
    )


def get_annotate_batch_sizes(texts: DataFrame) -> list[int]:
    df = tasks.annotate(
        texts,
        [utf8_bytes("text")],
        lambda batch: [[len(batch)] * len(batch)],
        "n int",
        slice_bytes=1 << 30,
    )
    return [n for (n,) in df.select("n").collect()]


def get_map_batch_sizes(texts: DataFrame) -> list[int]:
    df = tasks.map_batches(
        texts,
        lambda batches: ([[len(batch)] * len(batch)] for batch in batches),
        "n int",
    )
    return [n for (n,) in df.collect()]


@pytest.mark.parametrize("batch_sizes", [get_annotate_batch_sizes, get_map_batch_sizes])
def test_all_rows_are_processed_in_small_batches(texts, batch_sizes):
    sizes = batch_sizes(texts)
    assert len(sizes) == 2000 and max(sizes) <= 250


def test_respects_user_configured_batch_limit(texts, configure):
    configure({MAX_BATCH_BYTES_KEY: "64MB"})
    assert get_annotate_batch_sizes(texts) == [2000] * 2000


@pytest.mark.parametrize("run", [get_annotate_batch_sizes, get_map_batch_sizes])
def test_memory_is_released_after_a_task(spark, texts, run, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(tasks, "_release_memory", lambda: release_count.add(1))
    run(texts)
    assert release_count.value == 1


def test_model_unpickles_on_worker_without_package_installed():
    script = "import pickle, sys; sys.modules['quintet'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(NgramModel), check=True
    )
