"""Maintenance queries that validate, repair, import and export stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from patchmine.analytics import overview
from patchmine.functions.identifiers import is_json_file
from patchmine.operators import frames
from patchmine.operators.records import parse_records
from patchmine.operators.skew import salted_join
from patchmine.operators.text_tables import cast_flat_cves
from patchmine.plans import exports, maintenance, withdraw
from patchmine.queries.workspace import create_temp_store, save_and_reload
from patchmine.schemas import CVE
from patchmine.sources.scratch import Scratch, create_work_folder
from patchmine.sources.tables import (
    STORED_INPUTS,
    load_collection,
    load_for_parsing,
    load_table,
)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the four stored tables."""
    return frames.get_table_shapes(
        load_collection(spark, data_dir, declared=False).by_name()
    )


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations, duplicate rows and inconsistent hunks in the stored tables."""
    return overview.audit(load_collection(spark, data_dir))


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored tables into a new store, and return link and hunk counts for each remaining file."""
    tables = maintenance.compact(
        load_collection(spark, data_dir), create_temp_store(spark)
    ).collection()
    files = tables.patches.select("file_id", "url", "file_pos", "file_path")
    files_with_links = salted_join(
        files, frames.count_by_source("url", links=tables.repository), "url"
    )
    summary = files_with_links.join(
        frames.count_by_source("file_id", hunks=tables.hunks), "file_id", "left"
    )
    return summary.select(*files.columns, "links", "hunks").fillna({"hunks": 0})


def upsert_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into a copy of the stored cve table, and return each CVE with the action applied."""
    store = maintenance.import_tables(
        {CVE: load_table(spark, data_dir, "stored_cve")}, create_temp_store(spark)
    ).store
    snapshot = maintenance.upsert_cves(
        store, load_for_parsing(spark, data_dir, "cve_changes")
    )
    cves = snapshot.read(CVE).select(
        "cve_id",
        "state",
        "date_updated",
        "meta_title",
        "reference_urls",
        "problem_types",
    )
    return cves.join(snapshot.read(maintenance.UPSERTED), "cve_id", "left").fillna(
        {"action": "kept"}
    )


def withdraw_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rejected CVEs from a copy of the stored tables, and summarize the remaining rows per CVE and its commits."""
    before = load_collection(spark, data_dir)
    records = parse_records(
        load_for_parsing(spark, data_dir, "raw_cve").filter(is_json_file("path"))
    )
    states = before.cve.select("cve_id", "state").union(
        records.select("cve_id", "state")
    )
    rejected_ids = Scratch(spark).stage(
        states.filter("state = 'REJECTED'").select("cve_id")
    )
    after = withdraw.withdraw_cves(
        maintenance.import_tables(before.by_name(), create_temp_store(spark)).store,
        rejected_ids,
    ).collection()

    sum_exprs = {
        name: zeroifnull(F.sum(name)).alias(name) for name in ("files", "hunks")
    }
    counts_by_file = frames.count_by_source(
        "file_id", files=after.patches, hunks=after.hunks
    )
    counts_by_url = (
        before.patches.select("file_id", "url")
        .join(counts_by_file, "file_id")
        .groupBy("url")
        .agg(*sum_exprs.values())
    )
    counts_by_link = salted_join(
        before.repository.select("cve_id", "url").distinct(), counts_by_url, "url"
    )
    counts_by_cve = frames.count_by_source(
        "cve_id",
        had_record=before.cve,
        had_links=before.repository,
        listed=rejected_ids,
        records=after.cve,
        links=after.repository,
    )
    original_cves = counts_by_cve.filter("had_record + had_links > 0")
    summary = original_cves.selectExpr(
        "cve_id", "listed > 0 AS withdrawn", "records > 0 AS has_record", "links"
    )
    return summary.join(
        counts_by_link.groupBy("cve_id").agg(*sum_exprs.values()), "cve_id", "left"
    ).fillna(0, list(sum_exprs))


def export_commit_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full diff of each stored commit, with its CVEs and whether the diff is malformed or incomplete."""
    return exports.export_commit_diffs(
        load_collection(spark, data_dir), create_temp_store(spark)
    ).read(exports.COMMIT_DIFFS)


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored tables without their all-null columns, and report which columns were kept."""
    tables = dict(zip(STORED_INPUTS, load_collection(spark, data_dir, declared=False)))
    return maintenance.drop_empty_columns(tables, create_temp_store(spark)).read(
        maintenance.COLUMN_USE
    )


def import_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the all-string cve table to typed columns, convert null placeholders to nulls, and save it."""
    return save_and_reload(
        CVE, cast_flat_cves(load_for_parsing(spark, data_dir, "flat_cve"))
    )


def union_cve_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and flat cve tables by column name."""
    flat_cves = cast_flat_cves(load_for_parsing(spark, data_dir, "flat_cve")).drop(
        "bad_values"
    )
    return frames.union_batches(
        {"stored": load_table(spark, data_dir, "stored_cve"), "flat": flat_cves}
    )


def export_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hunks as CSV, verify that they round-trip losslessly, and return the main columns."""
    hunks = load_for_parsing(spark, data_dir, "stored_hunks")
    return exports.export_as_text(
        hunks, f"{create_work_folder(spark, 'export')}/hunks"
    ).select(
        "file_id",
        "hunk_pos",
        "file_path",
        "hunk_length",
        "section_header",
        "added_lines",
        "removed_lines",
        "code_before",
        "code_after",
    )
