"""Vocabularies and term weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, log, when

from quintet.functions.arrays import item_counts
from quintet.operators.joins import join_lookup
from quintet.operators.ranking import numbered
from quintet.workspace import materialize

VOCABULARY_SIZE = 262_144
MAX_STOP_WORDS = 10_000


def collect_stop_words(stop_words_df: DataFrame) -> list[str]:
    """Collect stop words to the driver for use in a column expression."""
    words = [row.word for row in stop_words_df.select("word").take(MAX_STOP_WORDS + 1)]
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list holds at most {MAX_STOP_WORDS} words.")
    return words


def select_top_terms(
    terms_df: DataFrame, occurrences: Column, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Select the ``size`` most frequent terms in each group, breaking ties in code point order.

    ``terms_df`` should be materialized, with one row per group and ``term``. Ranking is skipped unless a group has more
    than ``size`` terms.
    """
    if terms_df.groupBy(*by).count().filter(col("count") > size).isEmpty():
        return terms_df
    ranked_df = numbered(terms_df, [occurrences.desc(), "term"], by, "_rank")
    return materialize(ranked_df.filter(col("_rank") <= size).drop("_rank"))


def inverse_document_frequency(
    doc_freq: Column, n_documents: int, min_doc_freq: int = 2
) -> Column:
    """Return ``ln((n_documents + 1) / (doc_freq + 1))``, or 0 for a term in fewer than ``min_doc_freq`` documents."""
    return when(
        doc_freq >= min_doc_freq, log((n_documents + 1) / (doc_freq + 1))
    ).otherwise(0.0)


def tf_idf(
    documents_df: DataFrame,
    key_col: str,
    terms: Column,
    vocabulary_size: int = VOCABULARY_SIZE,
    min_doc_freq: int = 2,
) -> DataFrame:
    """Return ``term_count``, ``doc_freq`` and the TF-IDF ``weight`` for each vocabulary term in each document.

    Terms are counted within each row, so only the vocabulary is shuffled and ``key_col`` does not need to be unique.
    """
    term_counts_df = documents_df.select(
        key_col, inline(item_counts(terms)).alias("term", "term_count")
    )
    totals_df = term_counts_df.groupBy("term").agg(
        F.sum("term_count").alias("occurrences"), count("*").alias("doc_freq")
    )
    vocabulary_df = select_top_terms(
        materialize(totals_df), col("occurrences"), vocabulary_size
    ).drop("occurrences")
    idf = inverse_document_frequency(
        col("doc_freq"), documents_df.count(), min_doc_freq
    )
    return join_lookup(term_counts_df, vocabulary_df, "term").select(
        key_col,
        "term",
        col("term_count").cast("bigint"),
        "doc_freq",
        (col("term_count") * idf).alias("weight"),
    )
