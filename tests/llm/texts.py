"""Synthetic texts and helpers for the corpus operator tests."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"
# Null, empty and blank texts, assorted whitespace, non-ASCII characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a\tb\vc\fd\re\u00a0f\u2003g\x1ch",
    "日本語 ÉCOLE 🙂 \x00",
    "x" * 5000,
]


def random_words(seed: int, n_words: int, vocabulary: int = 1_000_000) -> list[str]:
    """Generate ``n_words`` random words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(
    words: list[str], seed: int, n_edits: int, vocabulary: int = 1_000_000
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        n_deleted, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_deleted] = [f"w{rng.randrange(vocabulary)}"] * n_inserted
    return words


def numbered(texts: list[str | None]) -> list[tuple[int, str | None]]:
    """Pair the texts with unique, shuffled IDs that include negative and very large values."""
    ids = [(n - 5) * 2**33 + n for n in range(len(texts))]
    random.Random(0).shuffle(ids)
    return list(zip(ids, texts))


def read_table_columns(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the ``documents`` table registered as a view."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
