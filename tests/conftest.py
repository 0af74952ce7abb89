import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from quintet.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from quintet.session import build_session
from quintet.sources.tables import create_inline_table
from tests import odd_rows
from tests.files import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with daylight saving time, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the standard tables at a scale factor that runs quickly but is enough to train models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the handcrafted edge cases in ``odd_rows`` as standard tables and return their folder."""
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in odd_rows.TABLES.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.fixture
def table(spark) -> Callable[[list, str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(create_inline_table, spark)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Provide a function that sets session configs for the duration of one test."""
    changed_keys = []

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            changed_keys.append(key)

    yield apply_settings
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force large-data code paths on small inputs: salt keys and disable broadcasts and partition coalescing."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            ROWS_PER_SALT_SETTING: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
