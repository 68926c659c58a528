"""Predict the CVSS 3.1 base score of a CVE from its text and weakness types."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
)

from patchmine.functions.words import prose_tokens, words
from patchmine.learning.evaluation import (
    TRAIN,
    ModelResult,
    absolute_error,
    data_split,
    filter_split,
)
from patchmine.learning.token_models import fit_regression
from patchmine.operators.fields import with_metric_scores
from patchmine.sources.scratch import Scratch

LOWEST_SCORE, HIGHEST_SCORE = 0.0, 10.0


def predict_severity(
    cves: DataFrame, model: PipelineModel | None = None
) -> ModelResult:
    """Return a ``predicted`` score for every CVE. Its metrics are used only as the label, never as features."""
    label = col("score_v3_1")
    tokens = concat(
        prose_tokens("descriptions", "meta_title"),
        words("problem_types"),
        words("impacts"),
    )
    examples = Scratch(cves.sparkSession).stage(
        with_metric_scores(cves).select(
            "cve_id",
            data_split(label, "cve_id").alias("data_split"),
            label.alias("label"),
            array_distinct(tokens).alias("tokens"),
        )
    )
    train_df = filter_split(examples, TRAIN)
    base_df = examples.drop("tokens")
    num_rows, mean_label = train_df.agg(count("*"), avg("label")).first()
    score_fn = partial(absolute_error, baseline=mean_label)
    if not num_rows and model is None:
        return ModelResult(
            base_df.withColumn("predicted", lit(None).cast("double")), score_fn
        )

    model = model or fit_regression(train_df, num_rows)
    predicted = least(greatest("prediction", lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
    return ModelResult(
        model.transform(examples).select(
            *base_df.columns, predicted.alias("predicted")
        ),
        score_fn,
        model,
    )
