"""Tests for versioned tables, the shared workspace and the CLI."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from quintet.__main__ import main
from quintet.catalog import discover_queries
from quintet.sources import files
from quintet.sources.csv_files import csv_export_table, read_csv
from quintet.sources.store import VersionedTable
from quintet.workspace import resolve_output_folder, override_conf, get_shared_folder
from tests.compare import assert_rows_equal
from tests.files import write_tree

SCHEMA = "key int, text string"


def test_replace_preserves_previous_versions_and_unrelated_files(
    spark, table, tmp_path
):
    versioned_table = VersionedTable(spark, write_tree(tmp_path, {"notes.txt": "mine"}))
    versioned_table.replace(table([(1, "old")], SCHEMA))
    versioned_table.replace(table([(2, "new")], SCHEMA))
    assert_rows_equal(versioned_table.read(), [(2, "new")])
    assert_rows_equal(versioned_table.read(version=0), [(1, "old")])
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.replace(table([(1, "old")], SCHEMA))
    with pytest.raises(PySparkException):
        versioned_table.replace(
            spark.range(9).select(
                when(col("id") < 8, 1).otherwise(raise_error("lost")).alias("key")
            )
        )
    assert_rows_equal(versioned_table.read(), [(1, "old")])
    assert_rows_equal(
        versioned_table.replace(table([(2, "new")], SCHEMA)), [(2, "new")]
    )


def test_append_with_same_version_replaces_previous_attempt(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert versioned_table.read().isEmpty()
    for version, text in [(0, "first"), (1, "abandoned"), (1, "second")]:
        versioned_table.append(table([(1, text)], SCHEMA), version)
    assert_rows_equal(versioned_table.read(), [(1, "first"), (1, "second")])


def test_upserts_are_periodically_compacted_into_full_snapshot(spark, table, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), SCHEMA, key=("key",), compact_after=2
    )
    for version in range(4):
        versioned_table.upsert(table([(-1, str(version)), (version, None)], SCHEMA))
    assert_rows_equal(
        versioned_table.read(), [(-1, "3"), (0, None), (1, None), (2, None), (3, None)]
    )
    assert (
        len(versioned_table.folders()) == 2 and len(versioned_table.superseded()) == 3
    )
    with pytest.raises(ValueError, match="key"):
        VersionedTable(spark, str(tmp_path)).read()


def test_small_upserts_do_not_rewrite_large_table(spark, table, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), SCHEMA, key=("key",), compact_after=2
    )
    versioned_table.replace(table([(key, f"old {key}") for key in range(5000)], SCHEMA))
    for version in range(1, 4):
        versioned_table.upsert(table([(0, str(version)), (-version, "new")], SCHEMA))
    assert [folder.split(".")[-1] for folder in versioned_table.folders()] == [
        "full",
        "merged",
    ]
    assert_rows_equal(
        versioned_table.read().filter("key < 2"),
        [(1, "old 1"), (0, "3"), (-1, "new"), (-2, "new"), (-3, "new")],
    )


def test_appends_are_compacted_without_per_batch_file_listing(
    spark, table, tmp_path, monkeypatch
):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, compact_after=3)
    versioned_table.append(table([(0, "row")], SCHEMA), 0)
    monkeypatch.delattr(files, "glob")
    for version in [*range(1, 9), 8, 9]:
        versioned_table.append(table([(version, "row")], SCHEMA), version)
    assert_rows_equal(
        versioned_table.read(), [(version, "row") for version in range(10)]
    )
    assert len(versioned_table.folders()) == 2


def test_glob_characters_in_table_path_are_treated_literally(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, f"{tmp_path}/run[1] {{a,b}}*", SCHEMA)
    for text in ("old", "older", "new"):
        versioned_table.replace(table([(1, text)], SCHEMA))
    assert_rows_equal(
        versioned_table.read().union(versioned_table.read(version=0)),
        [(1, "new"), (1, "old")],
    )


def test_manifest_points_external_readers_to_current_export(spark, table, tmp_path):
    for text in ("old", "new"):
        csv_export_table(spark, str(tmp_path)).replace(table([(1, text)], SCHEMA))
    (folder,) = json.loads((tmp_path / "_manifest.json").read_text())["current"]
    assert [file.read_text() for file in (tmp_path / folder).glob("*.csv")] == [
        "key,text\n1,new\n"
    ]


def test_overlapping_conf_overrides_restore_original_value(spark):
    first, second = (
        override_conf(spark, "spark.quintet.example", "held") for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.quintet.example") == "held"
    assert spark.conf.get("spark.quintet.example", None) is None


def test_reading_empty_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_read_csv_supports_schema_inference_and_no_header(spark, tmp_path):
    folder = write_tree(tmp_path, {"a.csv": "id,stars,title\n1,4.5,One\n"})
    assert read_csv(spark, folder).dtypes == [
        ("id", "int"),
        ("stars", "double"),
        ("title", "string"),
    ]
    assert_rows_equal(
        read_csv(spark, folder, header=False),
        [("id", "stars", "title"), ("1", "4.5", "One")],
    )


def test_default_output_folder_is_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in resolve_output_folder(spark)
    assert resolve_output_folder(spark) != resolve_output_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys, monkeypatch):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )
    monkeypatch.setattr("quintet.__main__.build_session", lambda master: spark)
    main(["posts_csv_load", "--data", odd_dir, "--out", str(tmp_path)])
    assert {path.name for path in Path(tmp_path).iterdir()} == {
        "result",
        "rows",
        "quarantine",
    }
