"""Set-similarity self-join that finds lines whose token set nearly matches that of an earlier line.

Only the existence of a match matters, so this uses a semi join that stops at the first match and emits no pairs.
Identical sets are deduplicated first. Skewed signatures are salted into blocks: each line probes its own block first,
which resolves most of a large group of near duplicates, and only unmatched lines go on to probe the other blocks.
"""

from dataclasses import dataclass
from operator import add, eq, gt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    ltrim,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from quintet.functions.arrays import let
from quintet.llm.corpus import materialize_lookup, attach, materialize
from quintet.llm.lines.prefixes import longest_prefix, prefix_signatures
from quintet.llm.lines.tokens import (
    frequency_levels,
    split_lines,
    tokens_by_rarity,
    distinct_token_hashes,
)

LINE_KEY = ["doc_id", "line_no"]
BITMAP_COLUMNS = [f"bitmap_{n}" for n in range(4)]


def find_near_duplicate_lines(
    texts: DataFrame, percent: int, block_lines: int
) -> DataFrame:
    """Return the ``(doc_id, line_no)`` of lines with at least ``percent`` Jaccard similarity to an earlier line."""
    if not 50 < percent <= 100:
        raise ValueError(
            f"The similarity must be above 50 and at most 100 percent, not {percent}."
        )
    summaries = materialize(_summarize_lines(texts, percent))
    exact_duplicates = materialize(_find_exact_duplicates(summaries))
    members = materialize(
        _bucket_members(
            prefix_signatures(
                summaries.join(
                    materialize_lookup(exact_duplicates), LINE_KEY, "left_anti"
                ),
                percent,
            )
        )
    )
    n_blocks = ceil(col("n_lines") / block_lines)
    members = members.withColumn("block", pmod(xxhash64("bucket", *LINE_KEY), n_blocks))
    skewed = members.filter(n_blocks > 1)
    filters = _PairFilters(percent)

    # Apply the filters that need no tokens first, since they prune most false-positive signature matches.
    later, earlier = (
        members.filter(n_blocks == 1).alias(side) for side in ("later", "earlier")
    )
    probes = materialize(
        later.join(earlier, filters.may_match(), "left_semi").union(skewed)
    )
    targets = materialize(
        earlier.join(later, filters.may_match(), "left_semi").union(skewed)
    )
    tokens = materialize(
        _with_bitmaps(materialize(_fetch_tokens(texts, probes.union(targets))))
    )

    def find_matches(probe_df: DataFrame, target_df: DataFrame) -> DataFrame:
        later = probe_df.join(tokens, LINE_KEY).alias("later")
        earlier = target_df.join(tokens, LINE_KEY).alias("earlier")
        return (
            later.join(earlier, filters.may_match() & filters.matches(), "left_semi")
            .select(LINE_KEY)
            .distinct()
        )

    same_block_matches = materialize(find_matches(probes, targets))
    other_blocks = array_remove(sequence(lit(0), n_blocks - 1), col("block"))
    unmatched = skewed.join(same_block_matches, LINE_KEY, "left_anti").withColumn(
        "block", explode(other_blocks)
    )
    return exact_duplicates.union(same_block_matches).union(
        find_matches(unmatched, skewed)
    )


@dataclass(frozen=True)
class _PairFilters:
    """Join conditions for bucket members aliased ``later`` and ``earlier``. Each filter bounds their token overlap."""

    percent: int

    def may_match(self) -> Column:
        """Check that a pair is in the same block, is correctly ordered, and passes the length and positional filters."""
        in_order = gt(*_pair_columns("doc_id")) | (
            eq(*_pair_columns("doc_id")) & gt(*_pair_columns("line_no"))
        )
        length_filter, positional_filter = (
            self._suffices(least(*_pair_columns(bound))) for bound in ("size", "reach")
        )
        return (
            eq(*_pair_columns("bucket"))
            & eq(*_pair_columns("block"))
            & in_order
            & length_filter
            & positional_filter
        )

    def matches(self) -> Column:
        """Check that a pair passes the bitmap filter and that its exact Jaccard similarity meets the threshold."""
        hamming_distance = sum(
            bit_count(left.bitwiseXOR(right))
            for left, right in map(_pair_columns, BITMAP_COLUMNS)
        )
        overlap = size(array_intersect(*_pair_columns("tokens")))
        return self._suffices(
            shiftright(add(*_pair_columns("size")) - hamming_distance, 1)
        ) & self._suffices(overlap)

    def _suffices(self, overlap: Column) -> Column:
        return (
            overlap.cast("bigint") * (100 + self.percent)
            >= add(*_pair_columns("size")).cast("bigint") * self.percent
        )


def _pair_columns(name: str) -> tuple[Column, Column]:
    return col(f"later.{name}"), col(f"earlier.{name}")


def _summarize_lines(texts: DataFrame, percent: int) -> DataFrame:
    """Compute the size, prefix and 96-bit digest of each non-blank line's token set."""
    sorted_tokens = tokens_by_rarity(col("line"), frequency_levels(texts))
    return (
        texts.select(
            "doc_id", posexplode(split_lines(col("text"))).alias("line_no", "line")
        )
        .filter(ltrim("line") != "")
        .select(*LINE_KEY, sorted_tokens.alias("ordered"))
        .select(
            *LINE_KEY,
            xxhash64("ordered").alias("digest"),
            F.hash("ordered").alias("more_digest"),
            size("ordered").alias("size"),
            longest_prefix(col("ordered"), percent).alias("prefix"),
        )
    )


def _find_exact_duplicates(summaries: DataFrame) -> DataFrame:
    """Return the keys of lines whose token set is identical to that of an earlier line."""
    digest_cols = ["digest", "more_digest"]
    digest_groups = summaries.groupBy(digest_cols).agg(
        F.min(struct(*LINE_KEY)).alias("earliest"), count("*").alias("n")
    )
    duplicates = attach(
        summaries, materialize(digest_groups.filter(col("n") > 1)), digest_cols
    )
    return duplicates.filter(struct(*LINE_KEY) != col("earliest")).select(LINE_KEY)


def _fetch_tokens(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute the given lines' tokens from the texts, which uses much less disk than storing tokens for all lines."""

    def tokenize_selected_lines(all_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda n: struct(
                n.alias("line_no"),
                distinct_token_hashes(get(all_lines, n)).alias("tokens"),
            ),
        )

    line_nos_by_doc = materialize_lookup(
        lines.groupBy("doc_id").agg(collect_set("line_no").alias("wanted"))
    )
    return texts.join(line_nos_by_doc, "doc_id").select(
        "doc_id", inline(let(split_lines(col("text")), tokenize_selected_lines))
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Bucket lines by shared signature. Signatures with identical sets of lines are merged into one bucket."""
    membership_hash = bit_xor(xxhash64(*LINE_KEY))
    signature_stats = signatures.groupBy("signature").agg(
        count("*").alias("n_lines"), membership_hash.alias("bucket")
    )
    members = signatures.join(
        materialize_lookup(signature_stats.filter(col("n_lines") > 1)), "signature"
    )
    return members.groupBy("bucket", "n_lines", *LINE_KEY, "size").agg(
        F.max("reach").alias("reach")
    )


def _with_bitmaps(lines: DataFrame) -> DataFrame:
    """Add ``BITMAP_COLUMNS``. Each token flips one bit, so Hamming distance is a lower bound on differing tokens."""
    token = col("token")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), shiftright(token, 32).cast("int")
    )
    masks = [
        when(pmod(token, lit(len(BITMAP_COLUMNS))) == i, bit).otherwise(0)
        for i in range(len(BITMAP_COLUMNS))
    ]
    tokens_by_line = lines.select(*LINE_KEY, explode("tokens").alias("token")).groupBy(
        LINE_KEY
    )
    return attach(
        lines,
        tokens_by_line.agg(
            *(bit_xor(mask).alias(name) for mask, name in zip(masks, BITMAP_COLUMNS))
        ),
        LINE_KEY,
    )
