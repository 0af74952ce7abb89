"""Remove repeated boilerplate lines, such as menus and notices, from documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from quintet.functions.arrays import let
from quintet.llm.corpus import (
    materialize_lookup,
    non_null_texts,
    deduplicate_by_id,
    temp_column_name,
)
from quintet.llm.lines.similarity_join import find_near_duplicate_lines


def remove_repeated_lines(
    docs: DataFrame, percent: int = 90, block_lines: int = 1024
) -> DataFrame:
    """Remove lines from ``text`` whose word set has at least ``percent`` Jaccard similarity with an earlier line's.

    Lines are split on line feeds and ordered by ``doc_id`` and line number, so matches within a document also count.
    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. Matching runs against the
    original input, so a removed line can still cause later lines to be removed. Adds ``n_removed`` and
    ``removed_lines`` (zero-based line numbers).

    Blank lines are always kept, null texts stay null, and a text with all its lines removed becomes the empty string.
    Rows with a null ID are excluded from matching. Rows with the same ID are deduplicated, keeping the maximum text.
    Empty input returns an empty DataFrame. Texts are never truncated. Other columns pass through, unless overwritten by
    an output column of the same name.
    """
    docs = deduplicate_by_id(docs)
    removed_col = temp_column_name()
    duplicate_lines = find_near_duplicate_lines(
        non_null_texts(docs), percent, block_lines
    )
    duplicates_by_doc = materialize_lookup(
        duplicate_lines.groupBy("doc_id").agg(
            sort_array(collect_list("line_no")).alias(removed_col)
        )
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), removed_col)
        return concat_ws(
            "\n", transform(retained_line_nos, lambda line_no: get(lines, line_no))
        )

    removed_line_nos = coalesce(removed_col, array().cast("array<int>"))
    output_columns = {
        "text": when(col(removed_col).isNull(), col("text")).otherwise(
            let(split("text", "\n"), rebuild_text)
        ),
        "n_removed": size(removed_line_nos).cast("bigint"),
        "removed_lines": removed_line_nos,
    }
    return (
        docs.join(duplicates_by_doc, "doc_id", "left")
        .withColumns(output_columns)
        .drop(removed_col)
    )
