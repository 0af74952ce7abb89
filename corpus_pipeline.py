"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last return
the ``documents`` schema. The first stage drops null and empty texts; the others keep them if called directly. Extra
columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from quintet.llm.bpe.tokenize import encode_and_decode
from quintet.llm.corpus import load, materialize
from quintet.llm.decontamination.leaks import flag_contamination, parse_benchmark_items
from quintet.llm.language.identify import identify_languages, is_held_out
from quintet.llm.language.ngrams import NgramModel
from quintet.llm.lines.removal import remove_repeated_lines
from quintet.llm.neardup.grouping import drop_near_duplicates
from quintet.llm.queries import standard_codec
from quintet.workspace import ensure_parallelism

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents where at least half the text is confidently identified as a single known language.

    Rows are evaluated independently.
    """
    docs = ensure_parallelism(docs)
    return (
        identify_languages(docs, NgramModel.fit(docs.filter(~is_held_out())))
        .filter("accepted")
        .select(OUTPUT_COLUMNS)
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    ``n_chars`` is recomputed. For duplicate ids, the row with the lexicographically greatest text is kept.
    """
    became_blank = (col("n_removed") > 0) & ~col("text").rlike(r"[^ \t-\r]")
    deduplicated = remove_repeated_lines(docs.select(OUTPUT_COLUMNS)).filter(
        ~became_blank
    )
    return deduplicated.withColumn("n_chars", length("text").cast("bigint")).select(
        OUTPUT_COLUMNS
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, breaking ties by greatest text."""
    return drop_near_duplicates(docs.select(OUTPUT_COLUMNS))


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table. Rows are evaluated independently."""
    flagged = flag_contamination(
        ensure_parallelism(docs),
        parse_benchmark_items(load(spark, sf_dir, "benchmark")),
    )
    return flagged.filter(~col("contaminated")).select(OUTPUT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed ``token_ids``, token count, and whether the ids decode back to the original text."""
    lossless = col("decoded") == coalesce("text", lit(""))
    encoded = encode_and_decode(ensure_parallelism(docs), standard_codec())
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", lossless.alias("lossless")
    )


STAGES = [
    ("language_id", filter_known_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", drop_contaminated_documents),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
