"""Queries that run each operator on its standard table with production parameters. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, concat_ws, sha2, size

from quintet.llm.bpe.codec import Codec
from quintet.llm.bpe.tokenize import encode_and_decode
from quintet.llm.corpus import load, materialize, split_words
from quintet.llm.decontamination.leaks import flag_contamination, parse_benchmark_items
from quintet.llm.extraction.extract import (
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
)
from quintet.llm.language.identify import identify_languages, is_held_out
from quintet.llm.language.ngrams import NgramModel
from quintet.llm.lines.removal import remove_repeated_lines
from quintet.llm.neardup.grouping import group_near_duplicates
from quintet.llm.pii.model import SpanModel, generate_synthetic_texts
from quintet.llm.pii.patterns import BASE_KINDS
from quintet.llm.pii.redaction import format_spans, redact
from quintet.llm.quality.calibration import Calibration
from quintet.llm.quality.signals import with_quality_counts
from quintet.llm.substrings.removal import remove_repeated_spans
from quintet.llm.warc.archive import write_archive
from quintet.llm.warc.index import build_capture_index, resolve_revisits
from quintet.workspace import resolve_output_folder, ensure_parallelism

VOCABULARY_FILE = "byte_bpe_50k.json"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return group_near_duplicates(ensure_parallelism(load(spark, data_dir, "documents")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark test items and return the evidence for each match."""
    flagged_df = flag_contamination(
        ensure_parallelism(load(spark, data_dir, "documents")),
        parse_benchmark_items(load(spark, data_dir, "benchmark")),
    )
    return flagged_df.select(
        "doc_id", "contaminated", size("leaks").cast("bigint").alias("n_items"), "leaks"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language mixture, training on the documents that are not ``held_out``."""
    docs = ensure_parallelism(load(spark, data_dir, "documents")).withColumn(
        "held_out", is_held_out()
    )
    predictions_df = identify_languages(
        docs, NgramModel.fit(docs.filter(~col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "accepted", "mixture"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in spans duplicated from earlier documents, and hash the remaining words."""
    deduplicated_df = remove_repeated_spans(
        ensure_parallelism(load(spark, data_dir, "documents"))
    )
    kept_words = concat_ws(" ", split_words(col("kept_text")))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a tree model trained on synthetic pages generated from the same table."""
    pages = load(spark, data_dir, "pages")
    model = fit_extractor(generate_synthetic_pages(pages))
    return extract_main_text(ensure_parallelism(pages), model).select(
        "page_id", "url", "text", "n_chars"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each record with its capture number for its URL."""
    files = write_archive(
        ensure_parallelism(load(spark, data_dir, "pages")),
        resolve_output_folder(spark, out_dir),
    )
    return resolve_revisits(build_capture_index(files)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the quality rules calibrated for its language."""
    counts_df = materialize(
        with_quality_counts(
            load(spark, data_dir, "documents").select("doc_id", "lang", "text")
        ).drop("text")
    )
    scored_df = Calibration.fit(counts_df, load(spark, data_dir, "labels")).judge(
        counts_df
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "worst_rule",
        "severity",
        "cutoff",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and return each document's remaining text and removed line count."""
    return remove_repeated_lines(load(spark, data_dir, "documents")).select(
        "doc_id", "n_removed", "text"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and secret spans, with per-kind counts and a digest of its base spans."""
    docs = load(spark, data_dir, "documents")
    kinds = col("base_spans.kind")
    return redact(
        ensure_parallelism(docs), SpanModel.fit(generate_synthetic_texts(docs))
    ).select(
        "doc_id",
        *(
            (size(kinds) - size(array_remove(kinds, k))).cast("bigint").alias(f"n_{k}")
            for k in BASE_KINDS
        ),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return encode_and_decode(
        ensure_parallelism(load(spark, data_dir, "documents")),
        standard_codec(tokenizer_dir),
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def standard_codec(tokenizer_dir: str | None = None) -> Codec:
    """Load the 50,000-token byte-level BPE codec from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Codec.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
