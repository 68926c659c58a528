"""Queries on CVE records and their fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchmine.functions.identifiers import is_json_file
from patchmine.operators import fields, records
from patchmine.operators.frames import union_by_name
from patchmine.plans import history, wide_table
from patchmine.plans.collect import collect_cves
from patchmine.queries.workspace import create_temp_store
from patchmine.schemas import CVE
from patchmine.sources.tables import load_for_parsing, load_table


def validate_cve_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each raw JSON file: ``ok`` or the reason it is invalid."""
    json_files = load_for_parsing(spark, data_dir, "raw_cve").filter(
        is_json_file("path")
    )
    return records.parse_records(json_files).select("path", "status", "cve_id", "state")


def commit_link_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that mention a commit URL anywhere in their raw text."""
    return records.find_commit_mentions(load_table(spark, data_dir, "raw_cve"))


def cve_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all CVEs in the raw snapshot, using only file names."""
    return records.catalog(load_table(spark, data_dir, "raw_cve"))


def build_cve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed cve table, quarantine invalid records, and return the table without its JSON columns."""
    snapshot = collect_cves(
        create_temp_store(spark), load_for_parsing(spark, data_dir, "raw_cve")
    )
    return snapshot.read(CVE).drop("metrics", "content")


def flatten_cve_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested fields of each record into one row per key-value pair."""
    return fields.flatten_fields(
        records.parse_cve_table(load_for_parsing(spark, data_dir, "raw_cve"))
    )


def build_cve_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide cve table with one column per key, and return each column's non-null count."""
    snapshot = wide_table.build_wide_table(
        create_temp_store(spark), load_for_parsing(spark, data_dir, "raw_cve")
    )
    return wide_table.wide_column_counts(snapshot)


def refresh_cve_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the wide table, and return each column's non-null count before and after."""
    store = create_temp_store(spark)
    versions = {
        "filled_before": wide_table.build_wide_table(
            store, load_for_parsing(spark, data_dir, "raw_cve")
        ),
        "filled_after": wide_table.refresh_wide_table(
            store, load_table(spark, data_dir, "cve_changes")
        ),
    }
    counts = union_by_name(
        wide_table.wide_column_counts(version).withColumnRenamed("filled", name)
        for name, version in versions.items()
    )
    return (
        counts.groupBy("column_name")
        .agg(*[F.sum(name).alias(name) for name in versions])
        .fillna(0)
    )


def collect_wide_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table from the previous snapshot, update it incrementally, and return the action per row."""
    store = create_temp_store(spark)
    before = wide_table.collect_wide_table(
        store, load_for_parsing(spark, data_dir, "raw_cve_prev")
    )
    after = wide_table.collect_wide_table(store, load_table(spark, data_dir, "raw_cve"))
    return wide_table.wide_row_changes(before, after)


def build_cve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every record version with its validity interval (SCD Type 2), and return them without ``content``."""
    raw_cves, change_feed = (
        load_table(spark, data_dir, name) for name in ("raw_cve", "cve_changes")
    )
    return (
        history.build_history(create_temp_store(spark), raw_cves, change_feed)
        .read(history.HISTORY)
        .drop("content")
    )


def metric_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity metrics of each stored CVE as key-value rows."""
    return fields.metric_entries(load_for_parsing(spark, data_dir, "stored_cve"))


def metric_scores_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored CVE with one base score column per CVSS version."""
    cves = load_for_parsing(spark, data_dir, "stored_cve").select("cve_id", "metrics")
    return fields.with_metric_scores(cves).drop("metrics")
