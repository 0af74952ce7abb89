"""Tests for PII detection and redaction against reference regexes and held-out examples.

All addresses, numbers and keys in this file are synthetic test data.
"""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quintet.llm import queries
from quintet.llm.boosting import sigmoid
from quintet.llm.corpus import load
from quintet.llm.pii.examples import generate_example
from quintet.llm.pii.model import (
    SpanModel,
    min_threshold_for_precision,
    generate_synthetic_texts,
    fit_platt_scaling,
)
from quintet.llm.pii.patterns import PREFILTER_PATTERN, base_spans, find_candidate_spans
from quintet.llm.pii.redaction import redact
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, read_table_columns

FRAGMENTS = "a|B_|@|.|-|+| |(|)|1|0|255|256|.7|4111 1111 1111 1111|x.org|\n|é|12345| at | dot |[.]|key=|::".split(
    "|"
)
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def expected_spans(text: str) -> list[tuple]:
    def digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        checksum = sum(
            d if n % 2 == 0 else 2 * d - 9 * (d > 4)
            for n, d in enumerate(reversed(digits(value)))
        )
        return 13 <= len(digits(value)) <= 19 and checksum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, data_dir) -> SpanModel:
    return SpanModel.fit(generate_synthetic_texts(load(spark, data_dir, "documents")))


@settings(max_examples=1000, deadline=None)
@given(TEXT_STRATEGY)
def test_base_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    assert base_spans(text) == expected_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not base_spans(
        text
    ) + find_candidate_spans(text)


def test_redaction_depends_on_format_and_context(table, model):
    cases = {
        "🙂 Write to jo.doe@example.org or 10.0.0.1.": "🙂 Write to [EMAIL] or [IP].",
        "Write to jo.doe [at] example [dot] org today": "Write to [EMAIL] today",
        "Ring (202) 555-0143 or +44 20 7946 0958 now": "Ring [PHONE] or [PHONE] now",
        "Paid by 4111 1111 1111 1111\nand DE89 3704 0044 0532 0130 00": "Paid by [CARD]\nand [IBAN]",
        "From 2001:db8::8a2e:370:7334 came SSN 123-45-6789": "From [IP] came SSN [NATIONAL_ID]",
        'token = "3f2a9c1e5b7d4086a1c3e5f7092b4d6f" here': 'token = "[SECRET]" here',
        "commit 3f2a9c1e5b7d4086a1c3e5f7092b4d6f here": None,
        "phone: 2025550143": "phone: [PHONE]",
        "order: 2025550143": None,
        "On 2024-03-17 we met at home. It cost 1 250 000 under version 4.0.": None,
        "9" * 100_000
        + " "
        + "a" * 100_000
        + " far.out@example.org": "9" * 100_000
        + " "
        + "a" * 100_000
        + " [EMAIL]",
    } | dict.fromkeys(EDGE_CASE_TEXTS)
    actual = redact(
        table([(None, text, 1) for text in cases] * 2, f"{DOCS_SCHEMA}, spans int"),
        model,
    ).collect()
    assert len(actual) == 2 * len(cases)
    assert {row.text: row.redacted for row in actual} == {
        text: masked or text or "" for text, masked in cases.items()
    }


def test_high_precision_and_recall_on_held_out_examples(table, model):
    examples = [
        generate_example("some other words that nobody trained on".split(), seed)
        for seed in range(1500)
    ]
    rows = redact(
        table([(n, text) for n, (text, _) in enumerate(examples)], DOCS_SCHEMA), model
    ).collect()
    predicted = {(row.doc_id, *span) for row in rows for span in row.spans}
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    assert (
        len(predicted & expected) / len(predicted) > 0.95
        and len(predicted & expected) / len(expected) > 0.95
    )


def test_platt_scaling_recovers_parameters_and_threshold_meets_target_precision():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.06)
    probs = np.array([0.55, 0.7, 0.9])
    labels = np.array([False, True, True])
    assert (
        min_threshold_for_precision(probs, labels, 0.9),
        min_threshold_for_precision(probs, ~labels, 0.9),
    ) == (0.56, np.inf)


def test_untrained_model_redacts_only_base_spans(table):
    untrained = SpanModel.fit(generate_synthetic_texts(table([], DOCS_SCHEMA)))
    assert redact(table([], DOCS_SCHEMA), untrained).isEmpty()
    assert (
        redact(table([(1, "a@b.cc (202) 555-0143")], DOCS_SCHEMA), untrained)
        .first()
        .redacted
        == "[EMAIL] (202) 555-0143"
    )


def test_personal_data_query_matches_reference(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    for doc_id, text in read_table_columns(data_dir, "documents", "doc_id", "text"):
        regex_spans = ["{}:{}:{}".format(*span) for span in expected_spans(text)]
        secret_spans = [
            "secret:{}:{}".format(*match.span())
            for match in re.finditer(r"AKIA\w{16}|(?<=token = \")\w+", text)
        ]
        counts = [
            sum(span.startswith(kind) for span in regex_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        digest = hashlib.sha256(",".join(regex_spans).encode()).hexdigest()
        assert tuple(rows_by_id.pop(doc_id)) == (
            doc_id,
            *counts,
            digest,
            ",".join(regex_spans + secret_spans),
        )
    assert not rows_by_id
