"""Substring deduplication: find and remove passages that repeat across documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, flatten

from quintet.llm.corpus import (
    attach,
    non_null_texts,
    deduplicate_by_id,
    temp_column_name,
    materialize,
    utf8_bytes,
)
from quintet.llm.substrings.edges import find_repeated_edges
from quintet.llm.substrings.unitigs import compact_edges, verify_passages
from quintet.llm.tasks import Columns, annotate
from quintet.llm.words import WordBatch

WINDOW_WORDS = 13
REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>, kept_text string"


def remove_repeated_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, so removals in one document do not affect another, and text repeated only within a document is kept. Adds
    ``n_words``, ``n_removed``, ``removed_spans`` (ranges of word indices) and ``kept_text``, in which each word keeps
    its trailing whitespace.

    Null text is treated as empty. Rows with a null id are excluded from matching. Rows with the same id are
    deduplicated, keeping the greatest text. Empty input returns an empty DataFrame. Long texts are never truncated.
    Other columns pass through, unless an added column of the same name replaces them.
    """
    docs = deduplicate_by_id(docs)
    texts = non_null_texts(docs)
    spans_col = temp_column_name()
    repeated = verify_passages(
        materialize(compact_edges(find_repeated_edges(texts, window_words))),
        texts,
        window_words,
    )
    doc_spans = materialize(
        repeated.groupBy("doc_id").agg(
            flatten(collect_list(array("start", "n_words"))).alias(spans_col)
        )
    )
    return annotate(
        attach(docs, doc_spans, how="left"),
        [utf8_bytes("text"), col(spans_col)],
        _remove_spans_batch,
        REMOVAL_SCHEMA,
    ).drop(spans_col)


def _remove_spans_batch(texts: list[bytes], spans: list[list[int] | None]) -> Columns:
    words = WordBatch(texts)
    return list(
        zip(
            *(
                _remove_spans(text, words.starts_in(i), spans[i])
                for i, text in enumerate(texts)
            )
        )
    )


def _remove_spans(
    text: bytes, word_starts: np.ndarray, spans: list[int] | None
) -> tuple:
    if not spans:
        return len(word_starts), 0, [], text.decode(errors="replace")
    merged = []
    for start, n_words in sorted(zip(spans[::2], spans[1::2])):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], start + n_words)
        else:
            merged.append((start, start + n_words))
    boundaries = [0, *np.append(word_starts, len(text))[np.ravel(merged)], len(text)]
    kept_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        len(word_starts),
        sum(stop - start for start, stop in merged),
        merged,
        kept_text.decode(errors="replace"),
    )
