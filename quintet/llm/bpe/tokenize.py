"""Encode text to token ids and decode it back, in a single pass with no shuffle.

Ids are packed as little-endian unsigned 32-bit integers, the format training jobs read:
``numpy.frombuffer(token_ids, "<u4")``. Rows are processed independently, so duplicates are preserved and empty input
produces empty output. Texts are never truncated. Input columns pass through, unless a result column of the same name
replaces them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from quintet.llm.bpe.codec import TOKEN_ID_DTYPE, Codec
from quintet.llm.corpus import utf8_bytes
from quintet.llm.tasks import Columns, annotate

SLICE_BYTES = 3 << 20
ENCODED_SCHEMA = "token_ids binary, n_tokens bigint"


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode ``text``, adding ``token_ids`` and ``n_tokens`` columns. Null or empty text yields no tokens.

    No tokens are inserted, and there is no padding or truncation. Special tokens in the text are encoded as their ids.
    """
    return annotate(
        docs,
        [utf8_bytes("text")],
        lambda texts: _encode_batch(texts, codec),
        ENCODED_SCHEMA,
        SLICE_BYTES,
    )


def decode(df: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null decodes to an empty string, and unknown ids are skipped."""
    packed = coalesce("token_ids", lit(b""))
    return annotate(
        df,
        [packed],
        lambda sequences: [codec.decode(sequences)],
        "decoded string",
        SLICE_BYTES,
    )


def encode_and_decode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Compute ``decode(encode(docs))`` in one Python worker, so callers can verify that encoding is lossless."""

    def round_trip(texts: list[bytes]) -> Columns:
        packed, counts = _encode_batch(texts, codec)
        return packed, counts, codec.decode(packed)

    return annotate(
        docs,
        [utf8_bytes("text")],
        round_trip,
        f"{ENCODED_SCHEMA}, decoded string",
        SLICE_BYTES,
    )


def _encode_batch(texts: list[bytes], codec: Codec) -> Columns:
    packed = codec.encode(texts)
    return packed, [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in packed]
