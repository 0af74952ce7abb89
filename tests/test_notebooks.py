"""Tests for directory input, persisted outputs and options of the notebook mining jobs."""

import pytest

from quintet.plans.notebooks import queries, sql
from quintet.plans.notebooks.collection import export_catalog, file_store, mirror_files
from quintet.plans.notebooks.corpus import catalog_files, extract_notebook_lines
from quintet.plans.notebooks.imports import (
    extract_imports,
    incidence_matrix,
    distinct_import_usage,
    report_import_correlations,
)
from quintet.plans.notebooks.report import write_corpus_report
from quintet.sources.files import glob
from quintet.sources.store import VersionedTable
from quintet.sources.tables import SCHEMAS, load
from tests import odd_rows
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows, run_sql
from tests.files import notebook, write_tree


@pytest.fixture
def files_of(table):
    def build_files(*notebooks: list[str]):
        files = [
            (f"o/r/{index}.ipynb", notebook(*lines))
            for index, lines in enumerate(notebooks)
        ]
        return table(files, "file_path string, body string")

    return build_files


def test_extract_imports_strips_aliases_and_keeps_package_prefix(files_of):
    lines_df = extract_notebook_lines(
        files_of(
            [
                "import os, sys",
                "import asyncio",
                "from a.b import c as d, e",
                "  import no",
            ]
        )
    )
    assert_rows_equal(
        extract_imports(lines_df).select("import_name"),
        [("os",), ("sys",), ("asyncio",), ("a.b.c",), ("a.b.e",)],
    )


def test_incidence_matrix_matches_substrings_only_when_enabled(files_of):
    usage_df = distinct_import_usage(
        extract_imports(
            extract_notebook_lines(files_of(["import re"], ["import requests"]))
        ),
        "library",
    )
    assert_rows_equal(
        incidence_matrix(usage_df).select("flags", "row_no"), [("10", 1), ("01", 2)]
    )
    assert_rows_equal(
        incidence_matrix(usage_df, match_substrings=True).select("flags", "row_no"),
        [("11", 1), ("10", 2)],
    )


def test_import_report_respects_level_and_limits(files_of):
    files_df = files_of(
        ["import a, b, always"], ["import a, b, always, rare"], ["import always"]
    )
    report_df = report_import_correlations(files_df, "library", top=3, keep=2)
    assert_rows_equal(
        report_df, [("library", a, b, 2, 2, 2.0, 1.0) for a in "ab" for b in "ab"]
    )


def test_approx_import_popularity_is_within_tolerance(spark, data_dir):
    estimates = to_sorted_rows(queries.import_popularity_approx(spark, data_dir))
    exact = to_sorted_rows(run_sql(sql.EXACT_IMPORT_REACH_SQL, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        estimate[3:] == pytest.approx(row[3:], rel=0.03)
        for estimate, row in zip(estimates, exact)
    )


def test_catalog_files_includes_hidden_and_empty_files(spark, tmp_path):
    files = {
        "ann/lab/pkg/__init__.py": "",
        "ann/lab/.hidden/é 100%.md": "é",
        "bob/x/a.bin": b"\xff",
        "bob/x/a.csv": "1",
    }
    expected = [
        ("ann/lab/pkg/__init__.py", "ann", "lab", "pkg/__init__.py", 0),
        ("ann/lab/.hidden/é 100%.md", "ann", "lab", ".hidden/é 100%.md", 2),
        ("bob/x/a.bin", "bob", "x", "a.bin", 3),
    ]
    assert_rows_equal(catalog_files(write_tree(tmp_path / "a tree", files)), expected)


def test_corpus_report_from_directory_matches_individual_jobs(spark, odd_dir, tmp_path):
    files = {
        path: body or ""
        for path, _, body, _ in odd_rows.REPO_FILES
        if path != "ann/lab/gone.md"
    }
    write_corpus_report(
        write_tree(tmp_path / "tree", files),
        load(spark, odd_dir, "stop_words"),
        f"{tmp_path}/out",
    )
    table_names = sorted(path.name for path in (tmp_path / "out").iterdir())
    assert len(table_names) == 6
    for name in table_names:
        assert_matches_sql(
            VersionedTable(spark, f"{tmp_path}/out/{name}").read(),
            getattr(sql, f"{name.upper()}_SQL"),
            odd_dir,
        )


def test_export_catalog_writes_selected_attributes_in_rank_order(
    spark, odd_dir, tmp_path, as_if_large
):
    export_catalog(load(spark, odd_dir, "repos"), str(tmp_path), attributes=["stars"])
    (catalog_dir,) = VersionedTable(spark, f"{tmp_path}/catalog").folders()
    csv_contents = [
        spark.read.text(file, wholetext=True).first().value
        for file in glob(spark, f"{catalog_dir}/*.csv")
    ]
    assert "".join(
        text.removeprefix("stars,place\n") for text in csv_contents
    ).split() == ["9,1", "7,2", "7,2", "0,4", "0,4"]


def test_mirror_files_upserts_changed_files_and_logs_failures_once(
    spark, table, odd_dir, tmp_path
):
    def run_mirror(**bodies: str | None) -> None:
        rows = [
            (f"ann/lab/{name}.py", odd_rows.START_TIME, body, None if body else "gone")
            for name, body in bodies.items()
        ]
        mirror_files(
            load(spark, odd_dir, "repos"),
            table(rows, SCHEMAS["repo_files"]),
            str(tmp_path),
        )

    run_mirror(a="one", b="two", c="three")
    run_mirror(a="changed", c=None)
    run_mirror(a="changed", c=None)
    stored_df = file_store(spark, str(tmp_path)).read()
    expected = [
        ("ann/lab/a.py", "changed"),
        ("ann/lab/b.py", "two"),
        ("ann/lab/c.py", "three"),
    ]
    assert_rows_equal(stored_df.select("file_path", "body"), expected)
    assert_rows_equal(
        VersionedTable(spark, f"{tmp_path}/error_log").read(),
        [("ann/lab/c.py", odd_rows.START_TIME, "ann/lab", "gone")],
    )
