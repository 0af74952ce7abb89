"""Find groups of near-duplicate documents in a corpus.

1. A single scan reduces each text to a few hundred bytes. Documents with identical shingle sets are deduplicated.
2. Documents that match on a MinHash band share a bucket. Skewed buckets are salted into blocks of bounded size.
3. Within each block, candidate pairs are filtered by odd sketch and verified on full shingle sets. Each band is salted
   differently, so a few bands connect almost all of a large duplicate group, at a cost linear in its size.
4. Skewed buckets with the same largest component are merged. Documents still outside that component are compared with
   every block of the merged bucket, so no candidate pair is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from quintet.llm.corpus import (
    materialize_lookup,
    attach,
    deduplicate_by_id,
    materialize,
    utf8_bytes,
)
from quintet.llm.neardup import tiles
from quintet.llm.neardup.sketches import BUCKET_HASH_BITS, SKETCH_SCHEMA, MinHashConfig
from quintet.llm.tasks import annotate, map_groups
from quintet.operators.graph import connected_components
from quintet.operators.ranking import top_k

SHINGLES_PER_SEAT = 2048
CROWDED_SEATS = 2
SLICE_BYTES = 1 << 19


def group_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig(), block_seats: int = 512
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Words are split on ASCII whitespace, with ASCII letters lowercased. Two documents share an edge if the Jaccard
    similarity of their shingle sets is at least the threshold. ``component_id`` is the minimum ``doc_id`` in the
    connected component, and that document is marked ``kept``. ``block_seats`` is the approximate block capacity, where
    each document uses one unit per ``SHINGLES_PER_SEAT`` shingles, rounded up.

    Null or blank texts have no shingles and no edges. Rows with a null ID have no edges, get a null component, and are
    kept. Rows with the same ID are deduplicated, keeping the maximum text. Empty input returns an empty DataFrame.
    Texts are never truncated, and other columns are ignored regardless of their names.
    """
    return _assign_components(
        deduplicate_by_id(docs.select("doc_id", "text")), config, block_seats
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig(), block_seats: int = 512
) -> DataFrame:
    """Return the documents that ``group_near_duplicates`` marks as ``kept``, with all their columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _assign_components(docs, config, block_seats)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return docs.join(materialize_lookup(duplicate_ids), "doc_id", "left_anti")


def _assign_components(
    docs: DataFrame, config: MinHashConfig, block_seats: int
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        annotate(
            texts, [utf8_bytes("text")], config.summarise, SKETCH_SCHEMA, SLICE_BYTES
        ).drop("text")
    )
    is_comparable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sketches = materialize(
        sketches.filter(is_comparable)
        .groupBy(*sketches.columns[1:])
        .agg(F.min("doc_id").alias("doc_id"))
    )

    members = materialize(_bucket_members(distinct_sketches))
    member_texts = materialize(
        texts.join(
            materialize_lookup(members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
    )

    def compute_components(tile_assignments: DataFrame) -> DataFrame:
        return materialize(
            connected_components(
                _links(tile_assignments, distinct_sketches, member_texts, config)
            )
        )

    initial_components = compute_components(_own_blocks(members, block_seats))
    skewed = _with_component(
        members.filter(col("bucket_seats") > block_seats), "doc_id", initial_components
    )
    merged_buckets = materialize(_unresolved_buckets(skewed))
    labelled = _with_component(
        distinct_sketches.select("digest", "doc_id"), "doc_id", initial_components
    )
    if not merged_buckets.isEmpty():
        labelled = _with_component(
            labelled,
            "component",
            compute_components(_build_block_pair_tiles(merged_buckets, block_seats)),
        )

    canonical_ids = materialize(
        labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    component_by_digest = labelled.join(canonical_ids, "component").select(
        "digest", "component_id"
    )
    component_id = when(is_comparable, col("component_id")).otherwise(col("doc_id"))
    grouped = sketches.join(component_by_digest, "digest", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )
    return grouped.withColumn("kept", equal_null("doc_id", "component_id"))


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, keeping the earliest band among buckets with identical members."""
    weight = ceil(col("n_shingles") / SHINGLES_PER_SEAT)
    entries = sketches.select(
        explode("buckets").alias("bucket"), "doc_id", weight.alias("seats")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            count("*").alias("n"),
            F.sum("seats").alias("bucket_seats"),
            bit_xor(xxhash64("doc_id")).alias("who"),
        )
        .filter(col("n") > 1)
        .groupBy("who", "bucket_seats")
        .agg(F.min("bucket").alias("bucket"))
    )
    return attach(entries, shared_buckets.drop("who"), "bucket")


def _own_blocks(members: DataFrame, block_seats: int) -> DataFrame:
    """Assign members to tiles for all-pairs comparison within each block.

    Each document uses only a few of its skewed buckets, because the cross-block pass covers the remaining pairs.
    """
    is_skewed = col("bucket_seats") > block_seats
    skewed_subset = top_k(
        members.filter(is_skewed), CROWDED_SEATS, ["bucket"], by=["doc_id"]
    ).drop("place")
    band = when(is_skewed, 0).otherwise(shiftright("bucket", BUCKET_HASH_BITS))
    block_members = (
        members.filter(~is_skewed)
        .union(skewed_subset)
        .withColumns({"component": col("doc_id"), "band": band})
    )
    block = _block_id(ceil(col("bucket_seats") / block_seats))
    return _assign_to_tiles(block_members, block, block, asks=True, answers=True)


def _unresolved_buckets(crowded: DataFrame) -> DataFrame:
    """Return the distinct members of buckets that span multiple components, with ``bucket`` set to the largest one."""
    largest_components = (
        crowded.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("main"),
            count("*").alias("n_components"),
        )
        .filter(col("n_components") > 1)
    )
    members = crowded.join(largest_components, "bucket").select(
        col("main").alias("bucket"), "doc_id", "seats", "component"
    )
    return members.distinct().withColumn("band", lit(0))


def _build_block_pair_tiles(merged_buckets: DataFrame, block_seats: int) -> DataFrame:
    """Pair each block of documents outside a merged bucket's largest component with each block of the whole bucket."""
    is_unresolved = col("component") != col("bucket")
    grid_sizes = merged_buckets.groupBy("bucket").agg(
        ceil(F.sum(when(is_unresolved, col("seats"))) / block_seats).alias("n_rows"),
        ceil(F.sum("seats") / block_seats).alias("n_columns"),
    )
    members = merged_buckets.join(materialize(grid_sizes), "bucket")
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    probes = members.filter(is_unresolved).withColumn(
        "column", _explode_block_ids(n_columns)
    )
    targets = members.withColumn("row", _explode_block_ids(n_rows))
    return _assign_to_tiles(
        probes, _block_id(n_rows), col("column"), asks=True, answers=False
    ).union(
        _assign_to_tiles(
            targets, col("row"), _block_id(n_columns), asks=False, answers=True
        )
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), n_blocks)


def _explode_block_ids(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1))


def _assign_to_tiles(
    members: DataFrame, row: Column, column: Column, asks: bool, answers: bool
) -> DataFrame:
    tile = concat_ws(":", F.hex("bucket"), row, column).alias("tile")
    return members.select(
        tile,
        "band",
        "doc_id",
        "component",
        lit(asks).alias("asks"),
        lit(answers).alias("answers"),
    )


def _links(
    tile_assignments: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Return the verified edges from all tiles. Texts are joined in only for candidates that pass the sketch filter."""
    with_sketches = tile_assignments.join(sketches, "doc_id").select(
        *tiles.TILE_COLUMNS
    )
    candidates = materialize(
        map_groups(
            with_sketches,
            lambda tile: tiles.filter_candidate_rows(tile, config),
            with_sketches.schema.toDDL(),
        )
    )
    with_texts = attach(texts, candidates).select(
        *tiles.TILE_COLUMNS, utf8_bytes("text").alias("text")
    )
    return materialize(
        map_groups(
            with_texts,
            lambda tile: tiles.find_verified_edges(tile, config),
            "a bigint, b bigint",
        )
    )


def _with_component(rows: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Set ``component`` by looking up ``node_col`` in ``components``. An isolated node is its own component."""
    joined = rows.join(components.toDF(node_col, "found"), node_col, "left")
    return joined.withColumn("component", coalesce("found", node_col)).drop("found")
