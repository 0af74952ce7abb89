"""Save fitted Spark ML pipelines and score texts with any supported type of saved model."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from quintet.operators.naive_bayes import NaiveBayes
from quintet.plans.sentiment.featurizers import FeaturizedBayes
from quintet.sources.models import ModelStore
from quintet.sources.tables import create_inline_table


def save_pipeline(model: PipelineModel, model_dir: str) -> None:
    """Replace the model in ``model_dir`` with a pipeline. An interrupted save leaves the previous model intact.

    The pipeline must read the ``text`` column, preserve the other columns, and add the class probabilities as
    ``probability``.
    """
    spark = SparkSession.active()
    pipeline_name = f"pipeline-{uuid.uuid4().hex}"
    model.save(f"{model_dir}/{pipeline_name}")
    ModelStore(spark, model_dir).save(
        create_inline_table(spark, [(pipeline_name,)], "pipeline string")
    )


def with_probability(texts: DataFrame, model_dir: str) -> DataFrame:
    """Add the positive class ``probability`` to a batch or streaming DataFrame; it is null where ``text`` is null.

    Uses the latest model saved in ``model_dir``: a pipeline, a featurizer with its classifier, or naive Bayes.
    """
    spark = texts.sparkSession
    (metadata,) = ModelStore(spark, model_dir).load()
    model_input = texts.select(
        struct("*").alias("_row"), coalesce("text", lit("")).alias("text")
    )
    if "pipeline" in metadata:
        scored = PipelineModel.load(f"{model_dir}/{metadata.pipeline}").transform(
            model_input
        )
        scored = scored.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    elif "featurizer" in metadata:
        scored = FeaturizedBayes.load(spark, model_dir).transform(model_input)
    else:
        scored = model_input.withColumn(
            "probability", NaiveBayes.load(spark, model_dir).probability("text")
        )
    return scored.select(
        "_row.*", when(isnotnull("_row.text"), col("probability")).alias("probability")
    )
