"""Compact repeated edges into unitigs (non-branching paths of the graph) and verify them against the texts.

A repeated passage is a walk along part of its source document's path. The graph branches, or a text ends, exactly where
a walk joins or leaves that path. The endpoints of all walks along a source are therefore its junctions, and the
segments between them are its unitigs. A single join of walks with junctions compacts every path, whatever its length.
"""

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    inline,
    row_number,
    size,
    sort_array,
)

from quintet.functions.arrays import let
from quintet.llm.corpus import attach, materialize, utf8_bytes
from quintet.llm.tasks import Rows, map_rows

SECTION_EDGES = 256
PASSAGE_DIGEST_SCHEMA = "doc_id bigint, start int, n_words int, spelling binary"


def compact_edges(edges: DataFrame) -> DataFrame:
    """Return ``(doc_id, start, n_edges, source_id, source_start)`` for each repeat of a unitig in a later document.

    Sources are split into sections of ``SECTION_EDGES`` edges to bound the size of each junction list.
    """
    section_keys = ["source_id", "section"]
    walks = materialize(_find_maximal_walks(edges))
    endpoints = walks.select(
        *section_keys, explode(array("enters", "leaves")).alias("junction")
    )
    junctions = materialize(
        endpoints.groupBy(*section_keys).agg(
            sort_array(collect_set("junction")).alias("junctions")
        )
    )

    def to_segments(bounds: Column) -> Column:
        n = size(bounds) - 1
        return arrays_zip(
            F.slice(bounds, 1, n).alias("source_start"),
            F.slice(bounds, 2, n).alias("source_end"),
        )

    walk_junctions = F.filter(
        "junctions", lambda junction: junction.between(col("enters"), col("leaves"))
    )
    return (
        walks.join(junctions, section_keys)
        .select(
            "doc_id", "source_id", "shift", inline(let(walk_junctions, to_segments))
        )
        .select(
            "doc_id",
            (col("source_start") + col("shift")).alias("start"),
            (col("source_end") - col("source_start")).alias("n_edges"),
            "source_id",
            "source_start",
        )
    )


def verify_passages(passages: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return ``(doc_id, start, n_words, source_id)`` for the passages confirmed to occur in an earlier document.

    Edges are matched by short hashes, which can collide in a large corpus. To drop false positives, the words of every
    passage, and of each distinct unitig source, are read back and compared by a 128-bit digest.
    """
    sources = passages.select("source_id", "source_start", "n_edges").distinct()
    doc_spans = (
        passages.select("doc_id", "start", "n_edges")
        .union(sources)
        .groupBy("doc_id")
        .agg(
            flatten(collect_list(array("start", col("n_edges") + (k - 1)))).alias(
                "spans"
            )
        )
    )
    texts_with_spans = attach(texts, doc_spans).select(
        utf8_bytes("text"), "doc_id", "spans"
    )
    digests = materialize(
        map_rows(texts_with_spans, _hash_passages, PASSAGE_DIGEST_SCHEMA)
    )
    first_docs = materialize(
        digests.groupBy("spelling").agg(F.min("doc_id").alias("source_id"))
    )
    return (
        attach(digests, first_docs, "spelling")
        .filter(col("source_id") < col("doc_id"))
        .drop("spelling")
    )


def _find_maximal_walks(edges: DataFrame) -> DataFrame:
    """Return the maximal runs of a document's edges that are also consecutive within one section of their source."""
    path_keys = ["doc_id", "source_id", "section", "shift"]
    source_pos = col("source_position")
    return (
        edges.withColumns(
            {
                "section": floor(source_pos / SECTION_EDGES),
                "shift": col("position") - source_pos,
            }
        )
        .withColumn(
            "run",
            source_pos
            - row_number().over(Window.partitionBy(*path_keys).orderBy(source_pos)),
        )
        .groupBy(*path_keys, "run")
        .agg(F.min(source_pos).alias("enters"), (F.max(source_pos) + 1).alias("leaves"))
        .drop("run")
    )


def _hash_passages(rows: Rows) -> Rows:
    for text, doc_id, spans in rows:
        words = text.split()
        for start, n_words in zip(spans[::2], spans[1::2]):
            passage_hash = hashlib.blake2b(
                b" ".join(words[start : start + n_words]), digest_size=16
            )
            yield doc_id, start, n_words, passage_hash.digest()
