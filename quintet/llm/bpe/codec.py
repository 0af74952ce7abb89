"""Byte-level BPE codec for encoding and decoding batches of texts."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from quintet.llm.arrays import (
    lengths_to_offsets,
    batch_slices_by_weight,
    ragged_indices,
)
from quintet.llm.bpe.merge_trees import EMPTY_TOKEN, Merges, apply_merges

# Byte-level pre-tokenization pattern. Merges never cross the boundaries of the resulting pieces.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in byte-level vocabularies; the rest map to characters starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_LEAVES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Codec:
    """A BPE tokenizer: byte-to-token mapping, merge rules, added tokens (matched whole) and token-to-bytes mapping."""

    byte_tokens: np.ndarray
    merges: Merges
    added_tokens: dict[str, int]
    spellings: pa.Array

    @classmethod
    def from_file(cls, path: str) -> "Codec":
        """Load a ``tokenizer.json``. Raise ``ValueError`` if it requires features beyond plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec, path)
        vocabulary = spec["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(b): b for b in PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        token_bytes = {
            token: bytes(map(char_to_byte.get, name))
            for name, token in vocabulary.items()
            if name not in added
        }
        token_bytes |= {token: name.encode() for name, token in added.items()}
        return cls(
            np.array(
                [
                    vocabulary[character]
                    for character in sorted(char_to_byte, key=char_to_byte.get)
                ]
            ),
            Merges.of(
                [
                    (vocabulary[left], vocabulary[right], vocabulary[left + right])
                    for left, right in pairs
                ]
            ),
            added,
            pa.array(
                [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)]
            ),
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text as packed token ids. Merges are applied once per distinct piece in the batch."""
        pretokenized = [self._pieces(text.decode(errors="replace")) for text in texts]
        pieces = pa.array(
            list(chain.from_iterable(pretokenized)), pa.string()
        ).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        tokens = encoded.values.to_numpy().astype(TOKEN_ID_DTYPE)
        offsets = encoded.offsets.to_numpy()
        return [
            tokens[start:stop].tobytes()
            for start, stop in pairwise(
                offsets[lengths_to_offsets(list(map(len, pretokenized)))]
            )
        ]

    def decode(self, packed: Sequence[bytes]) -> list[str]:
        """Decode each packed sequence to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        sequences = [
            np.frombuffer(ids, TOKEN_ID_DTYPE, len(ids) // TOKEN_ID_DTYPE.itemsize)
            for ids in packed
        ]
        token_bytes = self.spellings.take(
            np.minimum(np.concatenate(sequences), len(self.spellings) - 1)
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, sequences))), token_bytes
            ),
            b"",
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _pieces(self, text: str) -> list[str]:
        matched_tokens = sorted(
            (name for name in self.added_tokens if name in text), key=len, reverse=True
        )
        if not matched_tokens:
            return PRETOKENIZE_PATTERN.findall(text)
        parts = regex.split(f"({'|'.join(map(regex.escape, matched_tokens))})", text)
        return [
            piece
            for n, part in enumerate(parts)
            for piece in ([part] if n % 2 else PRETOKENIZE_PATTERN.findall(part))
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = lengths_to_offsets(lengths)
        tokens = self.byte_tokens[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, offsets[-1])
        ]
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            bucket = np.flatnonzero(widths == width)
            for batch in batch_slices_by_weight(widths[bucket], MAX_LEAVES_PER_BATCH):
                row, column = ragged_indices(lengths[bucket[batch]])
                flat_idx = offsets[bucket[batch]][row] + column
                padded = np.full((row[-1] + 1, width), EMPTY_TOKEN)
                padded[row, column] = tokens[flat_idx]
                tokens[flat_idx] = apply_merges(padded, self.merges)[row, column]
        for piece in pc.indices_nonzero(
            pc.is_in(pieces, pa.array(self.added_tokens, pa.string()))
        ).to_pylist():
            tokens[offsets[piece] : offsets[piece + 1]] = EMPTY_TOKEN
            tokens[offsets[piece]] = self.added_tokens[pieces[piece].as_py()]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(tokens != EMPTY_TOKEN)[offsets],
            tokens[tokens != EMPTY_TOKEN].astype(np.uint32),
        )


def _validate_byte_level_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer.")
