"""Feature engineering for raw passenger data, producing an imputed table, a sparse matrix or scaled arrays."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    substring,
    try_divide,
    when,
)

from quintet.functions.numbers import quantize_score, clip_upper, log_shift
from quintet.functions.text import personal_title
from quintet.operators.encoding import (
    Encoding,
    build_long_feature_matrix,
    fit_target_encoding,
    target_encode_out_of_fold,
    apply_target_encoding,
)
from quintet.operators.imputation import GroupMedians, column_medians, column_mode
from quintet.operators.joins import Lookup
from quintet.operators.linear import chi_square_p_value
from quintet.operators.ranking import with_ordinal_rank
from quintet.operators.scaling import Ranges
from quintet.plans.deliveries.loads import PASSENGER_HEADER_RENAMES
from quintet.sources.csv_files import read_csv_by_name
from quintet.sources.tables import SCHEMAS
from quintet.workspace import materialize

# Preprocessing constants: the offset for the fare's log transform, the cap on the parent/child count, the cabin and
# ticket prefix length, the defaults for a missing port and cabin, and the grouping columns most predictive of age.
FARE_LOG_OFFSET = 9
MAX_CHILDREN = 3
CODE_PREFIX_LENGTH = 2
USUAL_PORT, NO_CABIN = "S", "N"
AGE_IMPUTATION_KEYS = ("title", "sex", "embarked", "pclass")

NUMERIC_FEATURES = (
    "pclass",
    "age",
    "sibsp",
    "parch",
    "fare",
    "ticket_ratio",
    "have_child",
)
CATEGORICAL_FEATURES = ("sex", "ticket", "cabin", "embarked", "title")
FEWEST_PARTITIONS, ROWS_PER_PARTITION = 4, 50_000


def load_passengers(source: DataFrame | Sequence[str]) -> DataFrame:
    """Read and union passenger CSV files with headers, or return a DataFrame as is. Test files may omit the label."""
    if isinstance(source, DataFrame):
        return source
    spark = SparkSession.active()
    return reduce(
        DataFrame.union,
        (
            read_csv_by_name(
                spark, path, SCHEMAS["passengers"], PASSENGER_HEADER_RENAMES
            )
            for path in source
        ),
    )


def fold_from_id(n_folds: int) -> Column:
    """Derive the cross-validation fold from ``passenger_id``."""
    return pmod("passenger_id", lit(n_folds)).cast("int")


class Preparation(NamedTuple):
    """Fitted imputation values and ticket target encodings that can be applied to the same or new passengers."""

    port: str | None
    medians: dict[str, float]
    typical_ages: GroupMedians
    ticket_ratios: Lookup

    @classmethod
    def fit(
        cls,
        passengers: DataFrame,
        ratio_filters: Mapping[str, Column] | None = None,
        port: str | None = USUAL_PORT,
    ) -> "Preparation":
        """Fit on all rows. See ``prepare_passengers`` for the arguments."""
        port = port or column_mode(passengers, "embarked")
        df = _with_derived_columns(passengers, port)
        age_medians = GroupMedians.fit(df, "age", AGE_IMPUTATION_KEYS)
        target_means = fit_target_encoding(
            df, "ticket", "survived", ratio_filters or {"ticket_ratio": lit(True)}
        )
        return cls(
            port,
            column_medians(age_medians.fill(df), ["age", "fare"]),
            age_medians,
            Lookup.of(target_means),
        )

    def apply(self, passengers: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` and the features for each raw passenger row, without refitting."""
        df = apply_target_encoding(
            _with_derived_columns(passengers, self.port), self.ticket_ratios, "ticket"
        )
        imputed = self.typical_ages.fill(df).fillna(self.medians)
        return imputed.select(
            *(*passthrough_cols, "pclass", "sex", "age", "sibsp"),
            clip_upper(col("parch"), MAX_CHILDREN).alias("parch"),
            substring("ticket", 1, CODE_PREFIX_LENGTH).alias("ticket"),
            "fare",
            substring(coalesce("cabin", lit(NO_CABIN)), 1, CODE_PREFIX_LENGTH).alias(
                "cabin"
            ),
            *("embarked", *self.ticket_ratios.rows.drop("ticket").columns, "title"),
            (col("parch") != 0).cast("int").alias("have_child"),
        )


def _with_derived_columns(passengers: DataFrame, port: str | None) -> DataFrame:
    return passengers.withColumns(
        {
            "fare": log_shift(col("fare"), FARE_LOG_OFFSET),
            "title": personal_title("full_name"),
            "embarked": coalesce("embarked", lit(port)),
        }
    )


def prepare_passengers(
    source: DataFrame | Sequence[str],
    ratio_filters: Mapping[str, Column] | None = None,
    port: str | None = USUAL_PORT,
) -> DataFrame:
    """Return one row per passenger with imputed values, title, ticket survival ratio, and cabin and ticket prefixes.

    Missing ages are imputed with the group median, falling back to the overall median. Missing ports are filled with
    ``port``, or with the mode if it is None. By default ``ticket_ratio`` is fitted on all labelled rows. To prevent
    target leakage, pass ``ratio_filters``, which maps each output column to a predicate selecting the rows to fit on.
    """
    passengers = load_passengers(source)
    return Preparation.fit(passengers, ratio_filters, port).apply(
        passengers, "passenger_id", "survived"
    )


def encode_tickets(passengers: DataFrame, n_folds: int = 5) -> DataFrame:
    """Target-encode tickets with out-of-fold survival ratios, so a passenger's own label never leaks into the value."""
    df = passengers.select("passenger_id", "ticket", "survived")
    with_folds = df.withColumn(
        "fold", when(isnotnull("survived"), fold_from_id(n_folds))
    )
    return target_encode_out_of_fold(
        with_folds, "ticket", "survived", n_folds, "ticket_ratio"
    ).drop("ticket", "survived")


def build_sparse_matrix(passengers: DataFrame) -> DataFrame:
    """Return the non-zero entries of the passenger-by-feature matrix, with categorical columns one-hot encoded."""
    prepared = materialize(prepare_passengers(passengers))
    return build_long_feature_matrix(
        prepared, ["passenger_id"], NUMERIC_FEATURES, CATEGORICAL_FEATURES
    ).filter(col("value") != 0)


def rank_features(passengers: DataFrame) -> DataFrame:
    """Return each feature's chi-square ``score`` against survival, its ``p_value`` and its rank (``place``).

    Feature values are treated as frequencies and summed per class. Spark's built-in chi-square test would instead
    treat each distinct age or fare as a category.
    """

    @arrow_udf("double")
    def p_value(scores: pa.Array) -> pa.Array:
        return pa.array(
            [None if s is None else chi_square_p_value(s) for s in scores.to_pylist()],
            pa.float64(),
        )

    prepared = materialize(prepare_passengers(passengers))
    survival_rate = lit(prepared.agg(avg("survived")).first()[0])
    total = F.sum(when(isnotnull("survived"), col("value")))
    residual = F.sum(col("value") * col("survived")) - survival_rate * total
    scores = (
        build_long_feature_matrix(
            prepared, ["survived"], NUMERIC_FEATURES, CATEGORICAL_FEATURES
        )
        .groupBy("feature")
        .agg(
            try_divide(
                residual * residual, total * survival_rate * (1 - survival_rate)
            ).alias("score")
        )
    )
    ranked = with_ordinal_rank(scores, [quantize_score("score", 6).desc(), "feature"])
    return ranked.select("feature", "score", p_value("score").alias("p_value"), "place")


class ScaledSplit(NamedTuple):
    """Labelled passenger rows with ``is_holdout``, ``label`` and scaled features, plus the fitted ``encoding``."""

    rows: DataFrame
    encoding: Encoding

    @property
    def names(self) -> list[str]:
        return self.encoding.names

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(~col("is_holdout"))

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter("is_holdout")

    def cells(self) -> DataFrame:
        """Return the non-zero feature values in long format."""
        entries = self.encoding.cells()
        names = from_json(lit(json.dumps(self.names)), "array<string>")
        exploded = inline(arrays_zip(entries["indices"], entries["values"])).alias(
            "position", "value"
        )
        return (
            self.rows.select("passenger_id", "is_holdout", exploded)
            .filter(col("value") != 0)
            .select(
                "passenger_id",
                get(names, "position").alias("feature"),
                "is_holdout",
                "value",
            )
        )


def is_holdout() -> Column:
    """Return a predicate that assigns 30% of the labelled passengers to the holdout set."""
    return fold_from_id(10) < 3


def split_and_scale(passengers: DataFrame) -> ScaledSplit:
    """Split labelled passengers 70/30 and scale each feature by its training range, without leaking holdout labels."""
    return split_and_scale_prepared(
        materialize(prepare_passengers(passengers, {"ticket_ratio": ~is_holdout()}))
    )


def split_and_scale_prepared(prepared: DataFrame) -> ScaledSplit:
    """Split and scale prepared passengers whose ``ticket_ratio`` was fitted on the training rows only.

    Rows are repartitioned and sorted by id, with the partition count derived from the row count. Tree ensembles sample
    by row position, so results would otherwise depend on storage order and cluster configuration. Partitions are kept
    small because each boosting task reads its rows many times, through the cached data of all previous iterations.
    """
    is_labelled = isnotnull("survived")
    encoding = Encoding.fit(
        prepared,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        training=is_labelled & ~is_holdout(),
    )
    passthrough_cols = (
        "passenger_id",
        is_holdout().alias("is_holdout"),
        col("survived").alias("label"),
    )
    encoded = encoding.encode(prepared.filter(is_labelled), *passthrough_cols)
    ranges = Ranges.fit(
        encoded.filter(~col("is_holdout")), "numbers", len(encoding.numeric)
    )
    partitioned = encoded.repartition(
        max(FEWEST_PARTITIONS, -(-ranges.n_rows // ROWS_PER_PARTITION)), "passenger_id"
    )
    scaled = partitioned.sortWithinPartitions("passenger_id").withColumn(
        "numbers", ranges.scaled("numbers")
    )
    return ScaledSplit(materialize(scaled), encoding)
