"""One-hot encoding and target encoding of categorical columns."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    nullifzero,
    size,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quintet.operators.joins import Lookup, join_lookup
from quintet.sources.tables import create_inline_table

MISSING_LEVEL_INDEX = -1
MAX_INLINE_LEVELS = 64
MIN_ENCODING_SAMPLES = 2
DEFAULT_TARGET_MEAN = 0.5


def build_long_feature_matrix(
    df: DataFrame,
    keys: Sequence[str],
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Build a long-format feature matrix (``keys``, ``feature``, ``value``) for any number of levels.

    Categorical columns are one-hot encoded as ``column=level``, dropping the first level in code point order. Only
    indicators equal to 1 are emitted. Numeric columns are emitted for every row.
    """
    reference_levels = df.agg(
        *(F.min(column).alias(column) for column in categorical_cols)
    ).first()
    entries = [(lit(column), col(column).cast("double")) for column in numeric_cols] + [
        (
            when(
                col(column) != reference_levels[column],
                concat(lit(f"{column}="), column),
            ),
            lit(1.0),
        )
        for column in categorical_cols
    ]
    entry_array = array(
        *(
            struct(feature.alias("feature"), value.alias("value"))
            for feature, value in entries
        )
    )
    return df.select(*keys, inline(entry_array)).filter(isnotnull("feature"))


@dataclass(frozen=True)
class Encoding:
    """A sparse row encoding of the ``build_long_feature_matrix`` features, used as model input.

    Row size is independent of the number of levels. ``numeric`` maps numeric feature names to their expressions, and
    ``levels`` maps each categorical column to its one-hot encoded levels.
    """

    numeric: Mapping[str, Column]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        training: Column | None = None,
    ) -> "Encoding":
        """Collect the levels of each categorical column. Supports as many levels as a model can have weights.

        An indicator that is 1 in all ``training`` rows is stored as a numeric feature, since scaling shifts its zeros.
        """
        flagged = df.select(
            *categorical_cols,
            (lit(False) if training is None else training).alias("_trains"),
        )
        unpivoted = flagged.unpivot(
            "_trains", list(categorical_cols), "column", "level"
        )
        observed_levels = (
            unpivoted.groupBy("column", "level").agg(bool_or("_trains")).collect()
        )
        numeric_exprs = {name: col(name) for name in numeric_cols}
        levels = {}
        for name in categorical_cols:
            seen_in_training = {
                level: in_training
                for column, level, in_training in observed_levels
                if column == name
            }
            levels[name] = sorted(seen_in_training.keys() - {None})[1:]
            training_level, *other_levels = [
                level for level in seen_in_training if seen_in_training[level]
            ] or [None]
            if not other_levels and training_level in levels[name]:
                levels[name].remove(training_level)
                numeric_exprs[f"{name}={training_level}"] = col(name) == training_level
        return cls(numeric_exprs, levels)

    @property
    def names(self) -> list[str]:
        """The feature names in index order."""
        return [
            *self.numeric,
            *(
                f"{column}={level}"
                for column, levels in self.levels.items()
                for level in levels
            ),
        ]

    def encode(self, df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return ``passthrough_cols``, numeric values in ``numbers`` and active one-hot indices in ``levels``.

        Null numeric values become 0. Null, reference (first) and unseen levels become ``MISSING_LEVEL_INDEX``.
        Low-cardinality columns are looked up in an array literal; high-cardinality columns use a join.
        """
        index_exprs, offset = [], len(self.numeric)
        for column, levels in self.levels.items():
            if len(levels) <= MAX_INLINE_LEVELS:
                level_array = from_json(lit(json.dumps(levels)), "array<string>")
                index_exprs.append(
                    nullifzero(array_position(level_array, col(column))) + (offset - 1)
                )
            else:
                levels_df = create_inline_table(
                    df.sparkSession,
                    enumerate(levels, offset),
                    f"_at_{offset} int, `{column}` string",
                )
                df = join_lookup(df, levels_df, column, "left")
                index_exprs.append(col(f"_at_{offset}"))
            offset += len(levels)
        values = array(
            *(zeroifnull(expr.cast("double")) for expr in self.numeric.values())
        )
        indices = array(
            *(coalesce(index, lit(MISSING_LEVEL_INDEX)) for index in index_exprs)
        ).cast("array<int>")
        return df.select(
            *passthrough_cols,
            values.cast("array<double>").alias("numbers"),
            indices.alias("levels"),
        )

    def cells(self) -> Column:
        """Convert an encoded row to a struct of its stored features' ascending ``indices`` and their ``values``."""
        active_indices = array_remove("levels", MISSING_LEVEL_INDEX)
        indices = concat(lit(list(range(len(self.numeric)))), active_indices)
        values = concat("numbers", array_repeat(lit(1.0), size(active_indices)))
        return struct(indices.alias("indices"), values.alias("values"))

    def vector(self) -> Column:
        """Convert an encoded row to a Spark ML sparse vector. Parsing JSON is the only built-in way to create one."""
        vector_struct = (
            self.cells()
            .withField("type", lit(0))
            .withField("size", lit(len(self.names)))
        )
        vector_json = to_json(struct(vector_struct.alias("vector")))
        return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def fit_target_encoding(
    df: DataFrame, key: str, label: str, training_filters: Mapping[str, Column]
) -> DataFrame:
    """Compute the mean label per key for each named condition in ``training_filters``, ignoring unlabelled rows.

    A mean is null if fewer than ``MIN_ENCODING_SAMPLES`` rows match, and keys with only null means are dropped. All
    conditions, such as one per cross-validation fold, share a single aggregation.
    """
    return (
        df.filter(isnotnull(label))
        .groupBy(key)
        .agg(
            *(
                when(
                    count_if(condition) >= MIN_ENCODING_SAMPLES,
                    avg(when(condition, col(label))),
                ).alias(name)
                for name, condition in training_filters.items()
            )
        )
        .dropna("all", subset=list(training_filters))
    )


def apply_target_encoding(df: DataFrame, means: Lookup, key: str) -> DataFrame:
    """Join the means from ``fit_target_encoding`` on ``key``, filling missing ones with ``DEFAULT_TARGET_MEAN``."""
    return join_lookup(df, means, key, "left").fillna(
        DEFAULT_TARGET_MEAN, means.rows.drop(key).columns
    )


def target_encode_out_of_fold(
    df: DataFrame, key: str, label: str, n_folds: int, output_col: str
) -> DataFrame:
    """Add the count (``n_peers``) and mean label of the labelled rows with the same key outside each row's ``fold``.

    Labels never leak into their own fold. A row without a fold is encoded from all labelled rows with its key.
    """
    fold_filters = [col("fold") == fold for fold in range(n_folds)]
    key_stats = (
        df.filter(isnotnull(label))
        .groupBy(key)
        .agg(
            count("*").alias("_rows"),
            F.sum(label).alias("_labels"),
            array(*(count_if(in_fold) for in_fold in fold_filters)).alias(
                "_rows_by_fold"
            ),
            array(
                *(F.sum(when(in_fold, col(label))) for in_fold in fold_filters)
            ).alias("_labels_by_fold"),
        )
    )
    oof_count, oof_sum = (
        zeroifnull(c) - zeroifnull(get(f"{c}_by_fold", "fold"))
        for c in ("_rows", "_labels")
    )
    mean = when(oof_count >= MIN_ENCODING_SAMPLES, oof_sum / oof_count).otherwise(
        DEFAULT_TARGET_MEAN
    )
    return join_lookup(df, key_stats, key, "left").select(
        *df.columns, oof_count.alias("n_peers"), mean.alias(output_col)
    )
