"""Flag documents that leak benchmark items. The index is sent to the executors to avoid shuffling the documents."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    length,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from quintet.llm.corpus import temp_column_name, materialize, utf8_bytes
from quintet.llm.decontamination.matching import (
    LEAK_SCHEMA,
    ItemMatcher,
    ContaminationConfig,
)
from quintet.llm.tasks import annotate

SHARD_BYTES = 4 << 20
ITEM_OVERHEAD_BYTES = 32
SLICE_BYTES = 1 << 19
# A question ends before its last answer label or, failing that, after its last question mark.
LABELLED_ANSWER_PATTERN = r"(?is)\A(.*)(?:\banswer|\nA) ?:(.*)\z"
TRAILING_ANSWER_PATTERN = r"(?s)\A(.*\?|.*)(.*)\z"


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Parse each item's ``text`` into ``(item_id, question, answer)``.

    If no answer is detected, the entire text is treated as the question.
    """
    pattern = when(
        col("text").rlike(LABELLED_ANSWER_PATTERN), LABELLED_ANSWER_PATTERN
    ).otherwise(TRAILING_ANSWER_PATTERN)
    question, answer = (
        call_function("regexp_extract", col("text"), pattern, lit(group))
        for group in (1, 2)
    )
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Match each ``text`` against ``(item_id, question, answer)`` items and add ``leaks`` and ``contaminated`` columns.

    A document is contaminated if it has any leaks. Each leak holds the item ID, its best BM25 score and the question
    and answer overlaps, which are null for a part with no words. Matching ignores case and punctuation. Each index
    shard holds about ``shard_bytes`` of items (roughly 20,000 by default), and each additional shard requires another
    pass over the documents.

    Null texts, questions and answers are treated as empty and match nothing. Items are deduplicated, while duplicate
    documents produce duplicate results. If ``items`` is empty, nothing is flagged; if ``docs`` is empty, so is the
    result. Texts are never truncated. Existing columns are preserved unless an output column of the same name
    overwrites them.
    """
    shard_leaks_col = temp_column_name()
    empty_leaks = array().cast(f"array<{LEAK_SCHEMA}>")
    docs = docs.withColumn("leaks", empty_leaks)
    for shard_idx, shard in enumerate(_iter_shards(items, shard_bytes)):
        docs = _annotate_leaks(
            materialize(docs) if shard_idx else docs,
            ItemMatcher(shard, config),
            shard_leaks_col,
        )
        docs = docs.withColumn("leaks", concat("leaks", shard_leaks_col)).drop(
            shard_leaks_col
        )
    return docs.withColumn("contaminated", size("leaks") > 0)


def _annotate_leaks(
    docs: DataFrame, matcher: ItemMatcher, output_col: str
) -> DataFrame:
    return annotate(
        docs,
        [utf8_bytes("text")],
        lambda texts: [matcher.leaks(texts)],
        f"{output_col} array<{LEAK_SCHEMA}>",
        SLICE_BYTES,
    )


def _iter_shards(items: DataFrame, shard_bytes: int) -> Iterator[list[tuple]]:
    """Deduplicate the items, hash-partition them into shards of about ``shard_bytes`` and collect one at a time."""
    items = items.select(
        "item_id",
        utf8_bytes("question").alias("question"),
        utf8_bytes("answer").alias("answer"),
    ).distinct()
    n_bytes = (
        items.agg(
            F.sum(length("question") + length("answer") + ITEM_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    n_shards = -(-n_bytes // shard_bytes)
    for shard_idx in range(n_shards):
        shard_df = items.filter(
            pmod(xxhash64(*items.columns), lit(n_shards)) == shard_idx
        ).orderBy(items.columns)
        yield [
            (item_id, bytes(question), bytes(answer))
            for item_id, question, answer in shard_df.collect()
        ]
