"""Column expressions for tokenization, line splitting and other text processing."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_like,
    when,
    zip_with,
)

ASCII_WORD_PATTERN = "[a-z0-9_]+"
UNICODE_WORD_PATTERN = r"[\p{L}\p{Nd}_]+"


def tokens(text: Column | str, pattern: str = ASCII_WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern`` from the lowercased text, in order. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)


def remove_stop_words(words: Column | str, stop_words: Collection[str]) -> Column:
    """Remove stop words from ``words``, preserving order and duplicates."""
    return F.filter(words, lambda word: ~word.isin(list(stop_words)))


def bigrams(words: Column | str) -> Column:
    """Return each pair of adjacent words, joined by a space."""
    n_pairs = greatest(array_size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, n_pairs),
        F.slice(words, 2, n_pairs),
        lambda a, b: concat_ws(" ", a, b),
    )


def term_bucket(term: Column, n_buckets: int) -> Column:
    """Hash a term to a deterministic, zero-based bucket index."""
    return pmod(F.hash(term), lit(n_buckets))


def lines(text: Column | str) -> Column:
    """Split text into lines, dropping LF, CRLF and CR terminators. A trailing terminator adds no empty line."""
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"))


def split_lines_keep_ends(text: Column) -> Column:
    """Split text after each line feed, keeping the line endings."""
    return regexp_extract_all(text, lit(r"[^\n]++\n?|\n"), 0)


def is_heading(line: Column) -> Column:
    """Return whether a Markdown line is a heading. Indented headings are excluded."""
    return line.startswith("#")


def polarity_label(polarity: Column | str) -> Column:
    """Return 1 for the positive polarity code 4, ignoring padding, and 0 for any other value or null."""
    return when(regexp_like(polarity, lit(r"\A *\+?0*4 *\z")), 1).otherwise(0)


def personal_title(full_name: Column | str) -> Column:
    """Extract the first word ending in a dot, without the dot (``Mr`` in ``Doe, Mr. J. Q.``), or ``Other`` if none."""
    candidates = regexp_extract_all(full_name, lit(r"(?<!\S)(\S*)\.(?!\S)"))
    return coalesce(get(candidates, 0), lit("Other"))
