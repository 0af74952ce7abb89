"""Detect and redact PII spans in a DataFrame of texts, in a single pass with no shuffle."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, transform

from quintet.llm.arrays import lengths_to_offsets
from quintet.llm.corpus import utf8_bytes
from quintet.llm.pii.features import span_features
from quintet.llm.pii.model import SPANS_SCHEMA, SpanModel
from quintet.llm.pii.patterns import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    base_spans,
    find_candidate_spans,
)
from quintet.llm.tasks import Columns, annotate

CANDIDATES_PER_BATCH = 4096
REDACTION_SCHEMA = f"base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, redacted string"


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add the PII and secret spans found in each ``text``, along with the ``redacted`` text.

    ``base_spans`` holds well-formed email addresses, IP addresses, card numbers and international phone numbers.
    ``spans`` holds those plus the candidates that meet their kind's threshold, ordered by kind, then start. A candidate
    is dropped if it overlaps a base span or a selected candidate with higher probability; ties go to the longer span,
    then the earlier one. In ``redacted``, each span is replaced by a placeholder such as ``[EMAIL]``.

    Null text is treated as empty and has no spans. Duplicate rows are preserved, and empty input gives empty output.
    Texts are never truncated. Other columns pass through unchanged, unless an output column of the same name
    overwrites them.
    """
    return annotate(
        docs,
        [utf8_bytes("text")],
        lambda texts: _redact_batch(texts, model),
        REDACTION_SCHEMA,
    )


def format_spans(spans: str) -> Column:
    """Format an array of spans as comma-separated ``kind:start:end`` entries."""
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in Span._fields))
        ),
    )


def _redact_batch(encoded_texts: list[bytes], model: SpanModel) -> Columns:
    texts = [text.decode(errors="replace") for text in encoded_texts]
    lines = list(_prefilter_lines(texts))
    accepted = [[] for _ in texts]
    candidates = (
        (text_idx, span)
        for text_idx, start, end in lines
        for span in find_candidate_spans(texts[text_idx], start, end)
    )
    for batch in batched(candidates, CANDIDATES_PER_BATCH):
        probs = model.probabilities(
            np.array([span_features(texts[text_idx], span) for text_idx, span in batch])
        )
        for (text_idx, span), prob in zip(batch, probs.tolist()):
            if prob >= model.thresholds[span.kind]:
                accepted[text_idx].append((prob, span))

    matched_indices = {text_idx for text_idx, _, _ in lines}
    base = [
        base_spans(text) if text_idx in matched_indices else []
        for text_idx, text in enumerate(texts)
    ]
    spans = [
        _resolve_overlaps(len(text), base_matches, scored_spans)
        for text, base_matches, scored_spans in zip(texts, base, accepted)
    ]
    return base, spans, list(map(_mask_spans, texts, spans))


def _prefilter_lines(texts: list[str]) -> Iterator[tuple[int, int, int]]:
    """Return the text index, start and end of each line that matches the prefilter. Spans never cross a newline."""
    lines_by_text = pc.split_pattern(pa.array(texts, pa.string()), "\n")
    line_offsets = lengths_to_offsets(
        pc.utf8_length(lines_by_text.values).to_numpy() + 1
    )
    line_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines_by_text.values, PREFILTER_PATTERN)
    ).to_numpy()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[line_indices]
    text_offsets = line_offsets[lines_by_text.offsets.to_numpy()[text_indices]]
    starts = line_offsets[line_indices] - text_offsets
    ends = line_offsets[line_indices + 1] - 1 - text_offsets
    return zip(text_indices.tolist(), starts.tolist(), ends.tolist())


def _resolve_overlaps(
    n_chars: int, base_matches: list[Span], scored_spans: list[tuple[float, Span]]
) -> list[Span]:
    if not scored_spans:
        return base_matches
    ranked = sorted(
        scored_spans,
        key=lambda pair: (-pair[0], pair[1].start - pair[1].end, pair[1].start),
    )
    coverage_mask, selected = bytearray(n_chars), []
    for i, span in enumerate(base_matches + [span for _, span in ranked]):
        if i < len(base_matches) or coverage_mask.find(1, span.start, span.end) < 0:
            coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return sorted(selected, key=lambda span: (KINDS.index(span.kind), span.start))


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, prev_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if end > prev_end:
            parts += [text[prev_end:start], f"[{kind.upper()}]"]
            prev_end = end
    return "".join([*parts, text[prev_end:]])
