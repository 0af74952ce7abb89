"""Compute text quality signals and score documents against the rule thresholds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from quintet.functions.arrays import let
from quintet.llm.corpus import temp_column_name, split_words

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

# Conventional threshold for each rule. These act only as relative weights, since calibration scales them all.
DEFAULT_THRESHOLDS = {
    "symbols": 0.05,
    "capitals": 0.3,
    "non_letters": 0.25,
    "repeated_words": 0.3,
    "repeated_lines": 0.4,
    "long_words": 12.0,
    "short_words": 0.5,
}


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` and ``base_failed`` for each ``text``. Null text is treated as empty, so it fails.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by trigrams that occur more than once. Regardless of calibration, a document
    fails the base rules if it has fewer than 50 words or over half of them are in repeated trigrams. Texts are never
    truncated. Other columns pass through unchanged, unless an output column of the same name overwrites them.
    """
    text = coalesce("text", lit(""))
    words_col = temp_column_name()
    lines_col = temp_column_name()
    temp_columns = {
        words_col: split_words(text),
        lines_col: F.filter(split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
    }
    counts = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_ngram_words(col(words_col)),
        "n_lines": size(lines_col),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
    }
    counts_df = docs.withColumns(temp_columns).withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return counts_df.drop(words_col, lines_col).withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def worst_rule(thresholds: Mapping[str, float] = DEFAULT_THRESHOLDS) -> Column:
    """Return a struct of the highest ``severity`` (metric / threshold) and its ``rule``. Requires the ``COUNT_COLUMNS``."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    metrics = {
        "symbols": safe_ratio("n_symbols", "word_chars"),
        "capitals": safe_ratio("n_capitals", "word_chars"),
        "non_letters": safe_ratio("n_non_letters", "word_chars"),
        "repeated_words": safe_ratio("n_repeat_words", "n_words"),
        "repeated_lines": safe_ratio("n_dup_lines", "n_lines"),
        "long_words": safe_ratio("word_chars", "n_words"),
        "short_words": safe_ratio("n_words", "word_chars"),
    }
    rules = [
        struct((metrics[rule] / threshold).alias("severity"), lit(rule).alias("rule"))
        for rule, threshold in thresholds.items()
    ]
    return array_max(array(*rules))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so this takes O(n log n) time.

    Each n-gram is encoded as a string ending in a newline and its start index, as Spark sorts strings far faster than structs.
    """
    offsets = range(WINDOW_WORDS)

    def encode_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in offsets), lit("\n"), start
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def get_duplicate_starts(ngram: Column, index: Column) -> Column:
            pair = ngram, get(sorted_ngrams, index + 1)
            current_text, next_text = (
                substring_index(entry, "\n", 1) for entry in pair
            )
            return when(
                current_text == next_text,
                array(*(substring_index(entry, " ", -1).cast("int") for entry in pair)),
            )

        starts = array_distinct(
            flatten(array_compact(transform(sorted_ngrams, get_duplicate_starts)))
        )
        return size(
            array_distinct(
                flatten(
                    transform(
                        starts, lambda start: sequence(start, start + offsets[-1])
                    )
                )
            )
        )

    ngrams = transform(sequence(lit(0), size(words) - WINDOW_WORDS), encode_ngram)
    return when(
        size(words) > WINDOW_WORDS, let(sort_array(ngrams), count_covered_words)
    ).otherwise(0)
