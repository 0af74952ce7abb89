"""Find repeated edges in the De Bruijn graph of a corpus.

Each k-mer (k consecutive words) is an edge from its first k - 1 words to its last k - 1, so a document is a walk
through the graph. An edge is identified by its source: the smallest ``(doc_id, position)`` at which it occurs.

There are as many k-mers as words, and most occur once. They are therefore shuffled as hashes in compressed packets, at
about ten bytes each, and only duplicates become rows. K-mers are deduplicated within each input slice to limit skew:
a passage that appears in a third of all documents is sent to its bucket only once per slice.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length

from quintet.llm.arrays import mix64, run_start_mask, ragged_indices, window_hashes
from quintet.llm.corpus import attach, materialize, utf8_bytes
from quintet.llm.tasks import (
    Batches,
    Columns,
    partition_by_key,
    groups,
    map_batches,
    iter_column_slices,
)
from quintet.llm.words import WordBatch

SLICE_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 4 << 20
PACKET = "bucket bigint, n_kmers bigint, packet binary"
SIGHTING = (
    "doc_id bigint, position int, source_id bigint, source_position int, final boolean"
)


def find_repeated_edges(texts: DataFrame, k: int) -> DataFrame:
    """Return each ``(doc_id, position)`` whose edge has its ``(source_id, source_position)`` in an earlier document."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(4 * n_partitions, n_bytes // TEXT_BYTES_PER_BUCKET)
    # Sort for determinism, so that a retried task produces the same slices and packets.
    sorted_texts = texts.select(utf8_bytes("text"), "doc_id").sortWithinPartitions(
        "doc_id"
    )
    packets = map_batches(
        sorted_texts, lambda batches: _map_kmers(batches, k, n_buckets), PACKET
    )
    occurrences = materialize(
        map_batches(partition_by_key(packets), _reduce_kmers, SIGHTING)
    )

    final = occurrences.filter("final").drop("final")
    source_lookup = final.toDF(
        "source_id", "source_position", "first_id", "first_position"
    )
    resolved = attach(
        occurrences.filter(~col("final")),
        source_lookup,
        ["source_id", "source_position"],
        "left",
    ).select(
        "doc_id",
        "position",
        coalesce("first_id", "source_id").alias("source_id"),
        coalesce("first_position", "source_position").alias("source_position"),
    )
    return final.union(resolved).filter(col("source_id") < col("doc_id"))


def kmer_hashes(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """Return the hash of the k-mer that starts at each word."""
    return mix64(window_hashes(word_hashes, k)).view(np.int64)


def _map_kmers(batches: Batches, k: int, n_buckets: int) -> Iterator[Columns]:
    """Pack each slice's distinct k-mers. Duplicates go to negative buckets and point to their first local occurrence."""
    for texts, doc_ids in iter_column_slices(batches, SLICE_BYTES):
        words = WordBatch(texts)
        text_idx, positions = ragged_indices(np.maximum(0, words.counts - k + 1))
        hashes = kmer_hashes(words.hashes(), k)[words.bounds[text_idx] + positions]
        docs = np.array(doc_ids)[text_idx]
        dup_idx, first_idx = _find_duplicate_kmers(hashes, docs, positions)
        unique_idx = np.delete(np.arange(len(hashes)), dup_idx)
        yield _build_packets(
            hashes[unique_idx] % n_buckets,
            docs[unique_idx],
            positions[unique_idx],
            hashes[unique_idx],
        )
        dup_buckets = -1 - (mix64(docs[dup_idx].view(np.uint64)) % n_buckets).astype(
            np.int64
        )
        yield _build_packets(
            dup_buckets,
            docs[dup_idx],
            positions[dup_idx],
            docs[first_idx],
            positions[first_idx],
        )


def _reduce_kmers(batches: Batches) -> Iterator[Columns]:
    for buckets, counts, packets in groups(batches):
        is_final = buckets[0] >= 0
        docs, positions, *rest = np.hstack(
            [_unpack(*packet, 3 if is_final else 4) for packet in zip(packets, counts)]
        )
        if is_final:
            dup_idx, first_idx = _find_duplicate_kmers(rest[0], docs, positions)
            docs, positions, rest = (
                docs[dup_idx],
                positions[dup_idx],
                (docs[first_idx], positions[first_idx]),
            )
        yield docs, positions, *rest, np.full(len(docs), is_final)


def _find_duplicate_kmers(
    hashes: np.ndarray, docs: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate k-mers and of their first occurrences by document and position."""
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    repeated_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    repeated_idx = repeated_idx[
        np.lexsort((positions[repeated_idx], docs[repeated_idx], hashes[repeated_idx]))
    ]
    is_run_start = run_start_mask(hashes[repeated_idx])
    return (
        repeated_idx[~is_run_start],
        repeated_idx[is_run_start][np.cumsum(is_run_start) - 1][~is_run_start],
    )


def _build_packets(buckets: np.ndarray, *fields: np.ndarray) -> Columns:
    abs_buckets = np.abs(buckets)
    order = np.argsort(
        abs_buckets.astype(np.min_scalar_type(abs_buckets.max(initial=0))),
        kind="stable",
    )
    boundaries = [*np.flatnonzero(run_start_mask(buckets[order])), len(order)]
    bucket_indices = [order[start:stop] for start, stop in pairwise(boundaries)]
    packets = [
        _pack(np.stack([field[indices] for field in fields]))
        for indices in bucket_indices
    ]
    return (
        [buckets[indices[0]] for indices in bucket_indices],
        list(map(len, bucket_indices)),
        packets,
    )


def _pack(fields: np.ndarray) -> bytes:
    """Delta-encode the ids, byte-shuffle and compress, which leaves little but the hashes to store."""
    fields[0] = np.diff(fields[0], prepend=0)
    return pa.compress(
        fields.view(np.uint8).reshape(len(fields), -1, 8).swapaxes(1, 2).tobytes(),
        "lz4",
        asbytes=True,
    )


def _unpack(packet: bytes, n_kmers: int, n_fields: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packet, 8 * n_fields * n_kmers, "lz4"), np.uint8
    ).reshape(n_fields, 8, -1)
    fields = byte_planes.swapaxes(1, 2).copy().view(np.int64)[:, :, 0]
    fields[0] = np.cumsum(fields[0])
    return fields
