"""Linear models over token sets, with no limit on vocabulary size or number of labels.

The classifier is a naive Bayes model stored as a table, and is fitted and applied with joins. The regression uses
feature hashing to build fixed-width vectors and is solved iteratively.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    greatest,
    isnull,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from patchmine.sources.scratch import Scratch

_NUM_HASH_FEATURES = 1 << 16

# Weights are quantized to this step so that sums are exact and identical examples score the same in any row order.
_WEIGHT_STEP = 2**-20


def explode_tokens(examples: DataFrame) -> DataFrame:
    """Explode each example's distinct ``tokens`` into one row per hashed ``token``."""
    return (
        examples.withColumn("token", explode("tokens"))
        .withColumn("token", xxhash64("token"))
        .drop("tokens")
    )


def fit_classifier(
    examples: DataFrame, occurrences: DataFrame, z_threshold: float = 2.5
) -> DataFrame:
    """Fit a table of ``label``, ``prior``, ``token`` and ``weight``. Each label also has a row with a null token.

    ``occurrences`` has one ``label`` and ``token`` row per example and distinct token. A weight is the log lift of
    the label given the token, shrunk towards 0 by ``z_threshold`` standard deviations. This applies the same
    significance test to every token at any dataset size, and lets uninformative tokens be pruned.
    """
    scratch = Scratch(examples.sparkSession)
    label_counts, metrics = scratch.stage_and_measure(
        examples.groupBy("label").count(), rows=F.sum("count")
    )
    priors = label_counts.select(
        "label", (col("count") / (metrics["rows"] or 1)).alias("prior")
    )
    token_counts = occurrences.groupBy("token", "label").count().join(priors, "label")
    token_counts = token_counts.withColumn(
        "total", F.sum("count").over(Window.partitionBy("token"))
    )

    count = col("count")
    total = col("total")
    prior = col("prior")
    log_likelihood_ratio = _log_likelihood(count, total * prior) + _log_likelihood(
        total - count, total * (1 - prior)
    )
    shrunk_weight = log((count + 2 * prior) / (total + 2) / prior) * (
        1 - z_threshold / sqrt(2 * log_likelihood_ratio)
    )
    significant_df = token_counts.filter(
        (count > total * prior) & (2 * log_likelihood_ratio > z_threshold**2)
    )
    weights = significant_df.select(
        "label",
        "prior",
        "token",
        (F.round(shrunk_weight / _WEIGHT_STEP) * _WEIGHT_STEP).alias("weight"),
    )
    return scratch.stage(weights.unionByName(priors, allowMissingColumns=True))


def majority_label(model: DataFrame) -> tuple[str | None, float | None]:
    """Return the most frequent training label and its prior, or ``(None, None)`` for an empty model."""
    top_row = (
        model.filter(isnull("token"))
        .orderBy(desc("prior"), "label")
        .select("label", "prior")
        .first()
    )
    return tuple(top_row or (None, None))


def classify(
    examples: DataFrame,
    occurrences: DataFrame,
    key_columns: list[str],
    model: DataFrame,
) -> DataFrame:
    """Add the most likely label as ``predicted`` and its probability as ``confidence``. An empty model gives nulls."""
    label, prior = majority_label(model)
    fallback = examples.select(
        *key_columns, lit(label).cast("string"), lit(prior).cast("double"), lit(0.0)
    )
    token_weights = (
        occurrences.select(*key_columns, "token")
        .join(model, "token")
        .select(*key_columns, "label", "prior", "weight")
    )
    label_weights = (
        token_weights.union(fallback)
        .groupBy(*key_columns, "label", "prior")
        .agg(F.sum("weight").alias("weight"))
    )
    score = log("prior") + col("weight")
    scored = label_weights.withColumns(
        {"score": score, "best": F.max(score).over(Window.partitionBy(*key_columns))}
    )
    # Labels with no matching token still contribute their priors to the softmax denominator.
    unmatched_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max("best"))
    predictions = scored.groupBy(*key_columns).agg(
        F.min(struct(-col("score"), "label"))["label"].alias("predicted"),
        (1 / (F.sum(exp(col("score") - col("best"))) + unmatched_mass)).alias(
            "confidence"
        ),
    )
    return examples.join(predictions, key_columns)


def fit_regression(
    train_df: DataFrame, num_rows: int, penalty: float = 0.3
) -> PipelineModel:
    """Fit an elastic net from ``tokens`` to ``prediction``. Like sampling noise, the penalty scales as 1/sqrt(n)."""
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=penalty / math.sqrt(num_rows),
        elasticNetParam=0.9,
        standardization=False,
        maxIter=40,
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(train_df)


def _log_likelihood(observed: Column, expected: Column) -> Column:
    return zeroifnull(observed * log(try_divide(observed, expected)))
