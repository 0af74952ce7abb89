"""Chart job over the ``passengers``, ``repo_files``, ``movies`` and ``ratings`` tables."""

from pyspark.sql import DataFrame, SparkSession

from quintet.plans.charts.bars import genre_bars, size_bars, survival_bars
from quintet.plans.notebooks.corpus import (
    select_corpus_files,
    corpus_sizes,
    parse_documents,
)
from quintet.sources.tables import load


def report_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of the four report charts, with range labels, whole percentages and rating counts in millions."""
    survival = survival_bars(load(spark, data_dir, "passengers"))
    sizes = size_bars(
        corpus_sizes(
            parse_documents(select_corpus_files(load(spark, data_dir, "repo_files")))
        )
    )
    genres = genre_bars(
        load(spark, data_dir, "movies"), load(spark, data_dir, "ratings")
    )
    return survival.union(sizes).union(genres)
