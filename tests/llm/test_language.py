"""Tests for language identification on held-out documents and texts with known language proportions."""

import subprocess
import sys
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle

from quintet.llm import queries
from quintet.llm.corpus import load
from quintet.llm.language.identify import identify_languages, is_held_out
from quintet.llm.language.mixture import infer_mixtures
from quintet.llm.language.ngrams import NgramModel
from tests.compare import assert_rows_equal
from tests.llm.texts import DOCS_SCHEMA, read_table_columns


@pytest.fixture(scope="module")
def model(spark, data_dir) -> NgramModel:
    return NgramModel.fit(load(spark, data_dir, "documents").filter(~is_held_out()))


@pytest.fixture(scope="module")
def unseen(data_dir) -> dict[str, str]:
    """Return the long lines of the held-out documents, concatenated per language."""
    lines_by_lang = {}
    for doc_id, text, lang in read_table_columns(
        data_dir, "documents", "doc_id", "text", "lang"
    ):
        if zlib.crc32(str(doc_id).encode()) % 4 == 2 and not set(text) & set("*|!"):
            lines_by_lang.setdefault(lang, []).extend(
                line for line in text.split("\n") if len(set(line.split())) > 50
            )
    return {lang: " ".join(lines) for lang, lines in lines_by_lang.items()}


def test_identifies_language_of_held_out_documents(spark, data_dir):
    predictions = {
        row.doc_id: row for row in queries.document_languages(spark, data_dir).collect()
    }
    labels = dict(read_table_columns(data_dir, "documents", "doc_id", "lang"))
    assert predictions.keys() == labels.keys()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions.values()
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id]
                for row in predictions.values()
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.accepted for row in predictions.values()]) > 0.98


def test_recovers_mixture_languages_and_proportions(table, model, unseen):
    mixtures = [
        {"de": 1.0},
        {"en": 0.7, "fr": 0.3},
        {"es": 0.4, "de": 0.35, "en": 0.25},
    ]
    texts = [
        " ".join(
            unseen[lang][: int(4000 * proportion)]
            for lang, proportion in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = (
        identify_languages(table(list(enumerate(texts)), DOCS_SCHEMA), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, mixture in zip(predictions, mixtures):
        assert dict(row.mixture) == pytest.approx(mixture, abs=0.04)
        assert (row.lang_pred, row.accepted) == (
            next(iter(mixture)),
            max(mixture.values()) > 0.5,
        )


def test_mixture_includes_language_only_if_gain_exceeds_penalty():
    scores = np.array([[0.0] * 9 + [-8.0], [-30.0] * 9 + [0.0]])
    assert infer_mixtures(scores, np.array([10]), penalty=4)[
        0
    ].ravel() == pytest.approx([1, 0])
    assert infer_mixtures(scores, np.array([10]), penalty=1)[
        0
    ].ravel() == pytest.approx([0.9, 0.1], abs=0.001)


def test_handles_edge_case_rows(table, model, unseen):
    french_with_english_prefix = unseen["en"][:3000] + unseen["fr"][:3000] * 400
    texts = [
        None,
        "",
        "12 + 3 🙂",
        "a",
        "Это совсем другой язык, которого никто здесь не учил.",
        french_with_english_prefix,
    ]
    rows = [(doc_id, text, "mine") for doc_id, text in enumerate(texts)]
    predictions = identify_languages(
        table(rows + rows[-1:], f"{DOCS_SCHEMA}, score string"), model
    ).drop("text")
    predictions = predictions.orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in predictions[:3]] == [(0.0, "und", [], False)] * 3
    assert predictions[3].lang_pred in model.languages
    assert (
        predictions[4].lang_pred in model.languages
        and dict(predictions[4].mixture) == {"und": 1}
        and not predictions[4].accepted
    )
    assert predictions[5] == predictions[6] and predictions[5].lang_pred == "fr"
    assert identify_languages(table([], DOCS_SCHEMA), model).isEmpty()


def test_breaks_ties_alphabetically_and_predicts_undetermined_without_labels(table):
    training_schema = "text string, lang string"
    docs = table([(None, "same words")], DOCS_SCHEMA)
    tied_model = NgramModel.fit(
        table(
            [("same words", "yy"), ("same words", "xx"), (None, "aa"), ("other", None)],
            training_schema,
        )
    )
    assert_rows_equal(
        identify_languages(docs, tied_model).select("lang_pred"), [("xx",)]
    )
    assert_rows_equal(
        identify_languages(docs, NgramModel.fit(table([], training_schema))).select(
            "lang_pred"
        ),
        [("und",)],
    )


def test_pickled_model_runs_without_package_installed(model, tmp_path):
    worker_script = "import pickle, sys; sys.modules['quintet'] = None; pickle.load(sys.stdin.buffer).segment_scores(['a'])"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(model),
        cwd=tmp_path,
        check=True,
    )
