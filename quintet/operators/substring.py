"""A substring join that avoids a cross join between texts and patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    collect_set,
    concat,
    contains,
    explode,
    isnotnull,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from quintet.operators.joins import Lookup, join_lookup

# Anchor lengths, longest first. Longer anchors are more selective; each length in use adds one join key per character.
ANCHOR_LENGTHS = (4, 2, 1, 0)


def contains_join(
    texts_df: DataFrame, text_col: str, patterns_df: DataFrame, pattern_col: str
) -> DataFrame:
    """Join rows where ``text_col`` contains ``pattern_col`` as a literal substring, returning each pair once.

    A text can contain a pattern only if it contains the pattern's anchor, one of its character n-grams. Text n-grams
    are therefore equi-joined with the anchors, and each candidate pair is verified against the full pattern and text.
    Anchors are chosen by hash to avoid join key skew from common prefixes such as "the ".
    """
    anchor_length = coalesce(
        *(when(F.length(pattern_col) >= length, length) for length in ANCHOR_LENGTHS)
    )
    starts = sequence(lit(1), F.length(pattern_col) - anchor_length + 1)
    candidates = transform(
        starts, lambda start: substring(pattern_col, start, anchor_length)
    )
    anchor = array_min(
        transform(
            candidates,
            lambda ngram: struct(xxhash64(pattern_col, ngram), ngram.alias("piece")),
        )
    )
    anchor_lookup = Lookup.of(
        patterns_df.filter(isnotnull(pattern_col)).withColumn("_piece", anchor["piece"])
    )
    lengths = anchor_lookup.rows.agg(collect_set(F.length("_piece"))).first()[0] or [0]
    ngrams_df = texts_df.withColumn(
        "_piece", explode(concat(*(_pieces(text_col, length) for length in lengths)))
    )
    return (
        join_lookup(ngrams_df, anchor_lookup, "_piece")
        .filter(contains(text_col, pattern_col))
        .drop("_piece")
    )


def _pieces(text_col: str, length: int) -> Column:
    """Return the distinct overlapping character n-grams of the given length."""
    return array_distinct(regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{length}}}))")))
