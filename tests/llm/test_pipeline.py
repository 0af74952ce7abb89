"""Tests for the corpus pipeline: end to end with injected documents, and per stage with edge-case rows."""

import pytest

import corpus_pipeline
from quintet.llm.corpus import SCHEMAS, load
from quintet.llm.queries import standard_codec
from tests.llm.texts import EDGE_CASE_TEXTS, read_table_columns


def test_pipeline_filters_injected_cases_and_tokenizes_remaining_documents(
    spark, table, data_dir, tmp_path
):
    docs = read_table_columns(data_dir, "documents", *corpus_pipeline.OUTPUT_COLUMNS)[
        :300
    ]
    english = [
        word
        for _, text, lang, _, _ in docs
        if lang == "en"
        for word in text.split()
        if word.isalpha()
    ][::-7]
    original, second, third = (
        " ".join(english[start : start + 300]) for start in (0, 300, 600)
    )
    benchmark_text = read_table_columns(data_dir, "benchmark", "text")[0][0].replace(
        "\n", " "
    )
    injected = {
        -9: original,
        -8: "12 34 56 ?!",
        -7: original,
        -6: f"{second}\n{original}",
        -5: original.replace(" the ", "\nthe ", 9).replace(
            english[150], f"\n{english[150]}"
        ),
        -4: f"{third} {benchmark_text}",
    }
    docs += [
        (doc_id, text, "en", "planted", len(text)) for doc_id, text in injected.items()
    ]
    table(docs, SCHEMAS["documents"]).write.parquet(f"{tmp_path}/documents.parquet")
    load(spark, data_dir, "benchmark").write.parquet(f"{tmp_path}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = dict(
        zip(
            [row.doc_id for row in rows],
            standard_codec().decode([row.token_ids for row in rows]),
        )
    )
    assert {doc_id: text for doc_id, text in decoded.items() if doc_id < 0} == {
        -9: original,
        -6: second,
    }
    assert len(rows) > 250 and all(row.lossless for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(
    spark, table, data_dir, name, stage
):
    clean = (1, "Plain words of a clean document. " * 20_000, "en", "here", 660_000)
    rows = [
        clean,
        clean,
        (None,) * 5,
        *((n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, 2)),
    ]
    colliding_columns = [
        "accepted",
        "score",
        "n_removed",
        "kept",
        "contaminated",
        "leaks",
        "decoded",
        "n_tokens",
    ]
    docs = table(rows, SCHEMAS["documents"]).selectExpr(
        "*", *(f"'mine' AS {column}" for column in colliding_columns)
    )
    result = stage(spark, docs, data_dir)
    assert 1 in [row.doc_id for row in result.collect()]
    assert name == corpus_pipeline.STAGES[-1][0] or result.dtypes == docs.dtypes[:5]
    assert stage(spark, table([], SCHEMAS["documents"]), data_dir).isEmpty()
