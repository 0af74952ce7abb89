"""Tokenise lines into distinct word hashes and sort the tokens by ascending corpus frequency."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode,
    get,
    lit,
    replace,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    xxhash64,
)

from quintet.llm.corpus import normalize_whitespace

COUNTER_BITS = 16
LEVEL_BITS = 9
LEVELS_PER_DOUBLING = 4


def split_lines(text: Column) -> Column:
    """Split a text into lines, normalising whitespace so that words are separated only by spaces."""
    return split(normalize_whitespace(text), "\n")


def distinct_token_hashes(line: Column) -> Column:
    """Return the distinct 64-bit hashes of a line's words."""
    return array_except(_word_hashes(line), array(_empty_word_hash()))


def frequency_levels(texts: DataFrame) -> Column:
    """Return a constant array of log-scaled word counts, one for each of 2^``COUNTER_BITS`` hash buckets.

    Every word in the corpus is counted. Hash collisions only make the frequency order less precise; results are correct
    for any token order.
    """
    single_line_text = replace(normalize_whitespace(col("text")), lit("\n"), lit(" "))
    words = texts.select(explode(split(single_line_text, " ")).alias("word"))
    counts = dict(words.groupBy(_counter_index(xxhash64("word"))).count().collect())
    levels = (
        int(LEVELS_PER_DOUBLING * math.log2(counts.get(counter, 1)))
        for counter in range(1 << COUNTER_BITS)
    )
    return split(lit(",".join(map(str, levels))), ",").cast("array<bigint>")


def tokens_by_rarity(line: Column, levels: Column) -> Column:
    """Return a line's tokens, rarest first. Each hash drops its low bits to fit its frequency level in the high bits.

    Set operations run last, on non-nullable values, because only then does Spark generate code for primitive longs.
    """

    def prepend_level(token: Column) -> Column:
        level = shiftleft(
            coalesce(get(levels, _counter_index(token)), lit(0)), 64 - LEVEL_BITS
        )
        return level.bitwiseOR(shiftrightunsigned(token, LEVEL_BITS))

    return sort_array(
        array_except(
            transform(_word_hashes(line), prepend_level),
            array(prepend_level(_empty_word_hash())),
        )
    )


def _word_hashes(line: Column) -> Column:
    return transform(split(line, " "), lambda word: xxhash64(word))


def _empty_word_hash() -> Column:
    """Return the hash of the empty string, which splitting produces between consecutive spaces."""
    return xxhash64(lit(""))


def _counter_index(token: Column) -> Column:
    return shiftrightunsigned(token, 64 - COUNTER_BITS).cast("int")
