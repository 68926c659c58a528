"""Train/test splitting and evaluation metrics."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    sha2,
    when,
)

from patchmine.sources.filesystem import FileSystem
from patchmine.sources.store import Snapshot, Store

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


class ModelResult(NamedTuple):
    """A job's predictions, evaluation function and model. Pass the model back to the job to skip training."""

    predictions: DataFrame
    score: Callable[[DataFrame], dict]
    model: PipelineModel | DataFrame | None = None

    def publish(self, store: Store, name: str) -> Snapshot:
        """Publish the predictions as a table, with their test metrics as that version's report."""
        draft = store.draft()
        draft.replace(name, self.predictions)
        return draft.publish(**self.score(draft.read(name)))


def save_model(model: PipelineModel | DataFrame, path: str) -> None:
    """Write a fitted pipeline, or a table of weights or rules, to a new directory."""
    if isinstance(model, PipelineModel):
        model.save(path)
    else:
        model.write.parquet(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel | DataFrame:
    is_pipeline = FileSystem(spark, path).exists(f"{path}/stages")
    return PipelineModel.load(path) if is_pipeline else spark.read.parquet(path)


def is_held_out(key: Column | str) -> Column:
    """Return true for about 25% of keys. Equal keys get the same result across runs and clusters."""
    return sha2(key, 256) < "4"


def data_split(label: Column, key: Column | str) -> Column:
    """Assign ``test`` or ``train`` by the hash of ``key``, or ``unlabelled`` if the label is null."""
    return (
        when(label.isNull(), UNLABELLED).when(is_held_out(key), TEST).otherwise(TRAIN)
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("data_split") == split)


def averages(predictions: DataFrame, **measures: Column) -> dict:
    """Return the row count as ``test_rows`` and the mean of each measure."""
    means = [
        avg(measure.cast("double")).alias(name) for name, measure in measures.items()
    ]
    return predictions.agg(count("*").alias("test_rows"), *means).first().asDict()


def accuracy(predictions: DataFrame, baseline: str | None) -> dict:
    """Compute the test accuracy of the model and of always predicting the ``baseline`` label."""
    label = col("label")
    measures = {
        "accuracy": label == col("predicted"),
        "baseline_accuracy": label == lit(baseline),
    }
    return averages(filter_split(predictions, TEST), **measures)


def absolute_error(predictions: DataFrame, baseline: float | None) -> dict:
    """Compute the mean absolute test error of the model and of always predicting ``baseline``."""
    label = col("label")
    errors = {
        "error": F.abs(label - col("predicted")),
        "baseline_error": F.abs(label - lit(baseline)),
    }
    return averages(filter_split(predictions, TEST), **errors)


def area_under_roc(predictions: DataFrame) -> dict:
    """Compute test ROC AUC: the probability that a positive row outscores a negative one, with ties counting half."""
    test_df = filter_split(predictions, TEST)
    num_rows, num_labels = test_df.agg(
        count("*"), count_distinct(when(isnotnull("score"), col("label")))
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return {
        "test_rows": num_rows,
        "area_under_roc": evaluator.evaluate(test_df) if num_labels == 2 else None,
    }
