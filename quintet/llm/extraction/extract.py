"""Train a main-text classifier on DOM nodes and apply it to a DataFrame of pages in one pass with no shuffle."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from quintet.llm.boosting import BoostedTrees
from quintet.llm.corpus import bounded_sample, materialize, utf8_bytes
from quintet.llm.extraction.dom import Dom
from quintet.llm.extraction.features import DomForest, node_features
from quintet.llm.extraction.layouts import SyntheticPage, excerpt_blocks
from quintet.llm.tasks import (
    Batches,
    Columns,
    annotate,
    map_batches,
    iter_rows,
    iter_column_slices,
)

MAX_SAMPLE_PAGES = 300
N_LAYOUTS = 1500
MAX_TRAINING_NODES = 80_000
TRAINING_PARTITIONS = 6


def generate_synthetic_pages(
    pages: DataFrame,
    max_sample_pages: int = MAX_SAMPLE_PAGES,
    n_layouts: int = N_LAYOUTS,
) -> DataFrame:
    """Generate about ``n_layouts`` labelled ``(html, main_text)`` pages from at most ``max_sample_pages`` pages."""

    def generate_layouts(batches: Batches) -> Iterator[Columns]:
        for source, seed in iter_rows(batches):
            blocks = excerpt_blocks(_parse_pages([source])[0].texts)
            layouts = [SyntheticPage(blocks, seed + i) for i in range(layouts_per_page)]
            yield [layout.page for layout in layouts], [
                "\n".join(layout.main_text) for layout in layouts
            ]

    sample_df = materialize(bounded_sample(pages, "html", max_sample_pages))
    layouts_per_page = -(-n_layouts // max(1, sample_df.count()))
    seeded_df = sample_df.select(utf8_bytes("html"), xxhash64("html")).repartition(
        TRAINING_PARTITIONS
    )
    return materialize(
        map_batches(seeded_df, generate_layouts, "html string, main_text string")
    )


def fit_extractor(
    labelled_pages: DataFrame,
    max_nodes: int = MAX_TRAINING_NODES,
    n_trees: int = 100,
    depth: int = 7,
) -> BoostedTrees:
    """Fit boosted trees on a hash-based sample of at most ``max_nodes`` nodes from ``(html, main_text)`` pages.

    A node is labelled positive if any text block in its subtree is a line of ``main_text``.
    """

    def build_examples(batches: Batches) -> Iterator[Columns]:
        for sources, main_texts, page_hashes in iter_column_slices(batches):
            forest, main_lines = DomForest(_parse_pages(sources)), [
                set((text or "").split("\n")) - {""} for text in main_texts
            ]
            is_main = np.array(
                [
                    text in main_lines[page_idx]
                    for text, page_idx in zip(forest.texts, forest.page)
                ]
            )
            feature_rows = [
                row.tobytes() for row in np.ascontiguousarray(node_features(forest))
            ]
            yield np.array(page_hashes)[
                forest.page
            ], forest.nodes - forest.roots, feature_rows, forest.below(is_main) > 0

    pages = labelled_pages.select(utf8_bytes("html"), "main_text", xxhash64("html"))
    nodes = map_batches(
        pages,
        build_examples,
        "page bigint, node bigint, features binary, label boolean",
    )
    sample = nodes.orderBy(xxhash64("page", "node")).limit(max_nodes).toArrow()
    features = np.array(
        [np.frombuffer(row, np.float32) for row in sample["features"].to_pylist()]
    )
    return BoostedTrees.fit(
        features, sample["label"].to_numpy(), n_trees, depth, sampled=0.4
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main text extracted from ``html``, and an ``n_chars`` column with its length.

    Character references are decoded and whitespace within a block is collapsed to single spaces. Blocks, which also
    end at line breaks, are joined with newlines in document order. Pages that are null, empty or have no main text
    produce an empty string. Duplicate rows produce duplicate results, and empty input produces empty output. Pages are
    never truncated. Existing columns are preserved unless an output column of the same name overwrites them.
    """

    def extract_batch(sources: list[bytes]) -> Columns:
        forest = DomForest(_parse_pages(sources))
        selected = decode(
            forest.parents.tolist(),
            list(map(bool, forest.texts)),
            model.margins(node_features(forest)),
        )
        blocks = [
            text if is_selected else ""
            for text, is_selected in zip(forest.texts, selected)
        ]
        return [
            [
                "\n".join(filter(None, blocks[start:stop]))
                for start, stop in pairwise(forest.bounds)
            ]
        ]

    extracted_df = annotate(pages, [utf8_bytes("html")], extract_batch, "text string")
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def decode(
    parents: Sequence[int], is_text: Sequence[bool], margins: np.ndarray
) -> list[bool]:
    """Select the nodes that maximize the total log-odds, subject to parent-child consistency.

    An element is selected if and only if at least one of its children is. A bottom-up pass computes the maximum gain
    from selecting each subtree, and a top-down pass recovers the selection. Nodes must come after their parents, and a
    root is its own parent.
    """
    gains = margins.tolist()
    best_child = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if not is_text[node]:
            gains[node] += (
                -np.inf if best_child[node] is None else min(0, gains[best_child[node]])
            )
        if (parent := parents[node]) != node:
            gains[parent] += max(0, gains[node])
            if best_child[parent] is None or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    selected = []
    for node, parent in enumerate(parents):
        is_candidate = gains[node] > 0 or best_child[parent] == node
        selected.append(is_candidate and (parent == node or selected[parent]))
    return selected


def _parse_pages(sources: list[bytes]) -> list[Dom]:
    return [Dom(source.decode("utf-8-sig", errors="replace")) for source in sources]
