"""Flatten the semi-structured parts of CVE records into name-value pairs."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, inline_outer, when

from patchmine.functions.metrics import (
    first_number,
    first_text,
    metric_objects,
    metric_values,
)
from patchmine.functions.record_leaves import flatten_record

_CVSS_VERSIONS = ("2_0", "3_0", "3_1", "4_0")


def flatten_fields(cves: DataFrame) -> DataFrame:
    """Return one row per leaf field of each record, with its value in the column matching its type."""
    leaves = cves.select("path", flatten_record("content").alias("leaves"))
    # Use inline_outer because Catalyst infers a filter for a plain inline, which would evaluate the array twice.
    rows = (
        leaves.select("path", inline_outer("leaves"))
        .filter("name IS NOT NULL")
        .withColumns(_typed_value_columns())
    )
    return rows.select(
        "path",
        "origin",
        "name",
        "value_type",
        "text_value",
        "number_value",
        "items",
        "json_value",
    )


def with_metric_values(cves: DataFrame) -> DataFrame:
    """Add ``metric_values``, an array of the ``metric_pos``, ``name``, ``value_type`` and ``text`` of all metrics."""
    return cves.withColumn("metric_values", _metric_values())


def metric_entries(cves: DataFrame) -> DataFrame:
    """Return one row per value in each CVE's ``metrics``, across all metric families."""
    return (
        cves.select("cve_id", inline(_metric_values()))
        .withColumns(_typed_value_columns())
        .drop("text")
    )


def with_metric_scores(cves: DataFrame) -> DataFrame:
    """Add the first base score of each CVSS version, the v3.1 severity and vector, and the metric format."""
    return (
        cves.withColumn("objects", metric_objects("metrics"))
        .withColumns(_score_columns())
        .drop("objects")
    )


def _typed_value_columns() -> dict[str, Column]:
    value_type = col("value_type")
    text = col("text")
    return {
        "text_value": when(value_type.isin("string", "boolean"), text),
        "number_value": when(value_type == "number", text.try_cast("double")),
        "json_value": when(value_type.isin("array", "object"), text),
    }


@cache
def _metric_values() -> Column:
    return coalesce(metric_values(metric_objects("metrics")), array())


@cache
def _score_columns() -> dict[str, Column]:
    objects = col("objects")
    scores = {
        f"score_v{version}": first_number(objects, f"cvssV{version}.baseScore")
        for version in _CVSS_VERSIONS
    }
    return {
        **scores,
        "severity_v3_1": first_text(objects, "cvssV3_1.baseSeverity"),
        "vector_v3_1": first_text(objects, "cvssV3_1.vectorString"),
        "metric_format": first_text(objects, "format"),
    }
