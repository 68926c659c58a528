"""Queries that train models on the stored tables. Each publishes its predictions and test metrics."""

from pyspark.sql import DataFrame, SparkSession

from patchmine.learning import repairs, severity, suggestions, vulnerable_code, weakness
from patchmine.learning.evaluation import ModelResult
from patchmine.queries.workspace import create_temp_store
from patchmine.sources.tables import (
    load_collection,
    load_for_parsing,
    repartition_if_needed,
)

PREDICTIONS = "predictions"


def predict_missing_cwe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a CWE for each CVE that has a description, using descriptions and titles as features."""
    return _publish_predictions(
        weakness.predict_cve_weakness(load_for_parsing(spark, data_dir, "stored_cve"))
    )


def predict_missing_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a CVSS base score for each CVE, using descriptions and CWEs as features."""
    return _publish_predictions(
        severity.predict_severity(load_for_parsing(spark, data_dir, "stored_cve"))
    )


def classify_commit_weakness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a CWE for each fix commit, using its message, file paths and changed code as features."""
    tables = load_collection(spark, data_dir)
    return _publish_predictions(
        weakness.classify_commits(
            tables._replace(hunks=repartition_if_needed(tables.hunks))
        )
    )


def predict_vulnerable_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each side (before and after) of every C hunk is the vulnerable one."""
    return _publish_predictions(
        vulnerable_code.predict_vulnerable_code(_load_hunks(spark, data_dir))
    )


def suggest_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the known fix most likely to apply to each held-out hunk."""
    return _publish_predictions(
        suggestions.suggest_for_held_out(_load_hunks(spark, data_dir))
    )


def generate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate repaired code for each held-out hunk, using rules learned from the training hunks."""
    return _publish_predictions(repairs.repair_held_out(_load_hunks(spark, data_dir)))


def _load_hunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_for_parsing(spark, data_dir, "stored_hunks")


def _publish_predictions(result: ModelResult) -> DataFrame:
    return result.publish(
        create_temp_store(result.predictions.sparkSession), PREDICTIONS
    ).read(PREDICTIONS)
