"""Prefix filtering: generate signatures such that any two similar token sets share at least one.

Tokens are sorted in a global order, rarest first. Let k be the maximum number of a set's tokens that can be missing
from a similar set. The first ``k + 1`` tokens of two similar sets must then overlap (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008). In a large corpus, however, even rare words occur in many lines,
so joining on single tokens takes quadratic time. Instead, tokens are partitioned into g classes and the prefix is
extended by g tokens. Similar sets then share g + 1 prefix tokens, at least two of which are in the same class (Wang et
al., "Local similarity search for unstructured text", 2016). There are about twice as many same-class pairs as tokens in
the standard prefix, but they rarely match by chance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    least,
    length,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

MAX_SCANNED_TOKENS = 2000


def longest_prefix(sorted_tokens: Column, percent: int) -> Column:
    """Return the longest prefix of the rarest-first tokens that ``prefix_signatures`` needs."""
    size = F.size(sorted_tokens).cast("bigint")
    return F.slice(
        sorted_tokens,
        1,
        _max_unmatched_tokens(size, percent)
        + _n_classes(_max_candidate_size(size, percent), percent)
        + 1,
    )


def prefix_signatures(token_sets: DataFrame, percent: int) -> DataFrame:
    """Generate signatures and positional bounds for distinct token sets ``(doc_id, line_no, size, prefix)``.

    ``reach`` is an upper bound on the overlap with another set when this is their first shared signature. A pair of sets
    uses the class count of the larger one, so a set just below a class count boundary emits signatures for both counts.
    """
    size = col("size").cast("bigint")
    n_classes = col("n_classes")
    max_size = _max_candidate_size(size, percent)
    class_exponents = sequence(
        *(_log2_n_classes(bound, percent) for bound in (size, max_size))
    )
    prefix = F.slice("prefix", 1, _max_unmatched_tokens(size, percent) + n_classes + 1)
    position = col("place")
    tokens = (
        token_sets.filter(max_size > size)
        .withColumn("doublings", explode(class_exponents))
        .withColumn("n_classes", _power_of_two(col("doublings")))
        .select("*", posexplode(prefix).alias("place", "token"))
        .withColumn("class", col("token").bitwiseAND(n_classes - 1))
    )
    # Pair same-class tokens by scanning the prefix, or with a self-join for large sets where scanning is too slow.
    small_sets = tokens.filter(size <= MAX_SCANNED_TOKENS)
    large_sets = tokens.filter(size > MAX_SCANNED_TOKENS).drop("prefix")
    rarer_token = col("rarer")
    join_keys = ["doc_id", "line_no", "n_classes", "class"]
    scanned = small_sets.withColumn("rarer", explode("prefix")).filter(
        rarer_token.bitwiseAND(n_classes - 1) == col("class")
    )
    joined = large_sets.join(
        large_sets.select(*join_keys, col("token").alias("rarer")), join_keys
    )
    pairs = joined.unionByName(scanned.drop("prefix")).filter(
        rarer_token < col("token")
    )
    return pairs.select(
        xxhash64(n_classes, rarer_token, "token").alias("signature"),
        *("doc_id", "line_no", "size"),
        (least(n_classes, position) + size - position).alias("reach"),
    )


def _max_unmatched_tokens(size: Column, percent: int) -> Column:
    return floor(size * (100 - percent) / 100)


def _max_candidate_size(size: Column, percent: int) -> Column:
    return floor(size * 100 / percent)


def _log2_n_classes(size: Column, percent: int) -> Column:
    return length(F.bin(_max_unmatched_tokens(size, percent))) - 1


def _n_classes(size: Column, percent: int) -> Column:
    return _power_of_two(_log2_n_classes(size, percent))


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), exponent)
