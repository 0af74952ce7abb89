"""Helpers for creating test input files."""

import json
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from quintet.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file with the schema of the standard table ``table_name``."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def read_table(data_dir: str, table_name: str) -> list[tuple]:
    """Read the rows of a standard table as tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    """Write files under ``root`` and return its path."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def riff_chunk(chunk_id: bytes, content: bytes) -> bytes:
    """Build a RIFF chunk, padded to an even length."""
    return (
        chunk_id
        + struct.pack("<I", len(content))
        + content
        + b"\0" * (len(content) % 2)
    )


def wav(
    samples,
    sample_rate: int = 8000,
    channels: int = 1,
    bits: int = 16,
    before: bytes = b"",
    after: bytes = b"",
) -> bytes:
    """Build a WAV file, with optional extra chunks before and after the data chunk."""
    frame_size = channels * bits // 8
    fmt_chunk = riff_chunk(
        b"fmt ",
        struct.pack(
            "<HHIIHH",
            1,
            channels,
            sample_rate,
            sample_rate * frame_size,
            frame_size,
            bits,
        ),
    )
    return riff_chunk(
        b"RIFF",
        b"WAVE"
        + fmt_chunk
        + before
        + riff_chunk(b"data", np.asarray(samples, "<i2").tobytes())
        + after,
    )


def notebook(*code_lines: str, markdown: str = "") -> str:
    """Build the JSON for a notebook with one Markdown cell and one code cell."""
    code_cell = {
        "cell_type": "code",
        "source": [f"{line}\n" for line in code_lines],
        "outputs": [{"text": ["import no"]}],
    }
    return json.dumps(
        {"cells": [{"cell_type": "markdown", "source": markdown}, code_cell]}
    )


def delete_last_commit(out_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = out_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
