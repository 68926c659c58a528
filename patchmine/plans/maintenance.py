"""Maintenance jobs for stores populated by appends: upserts, compaction and dropping all-null columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from patchmine.functions.identifiers import is_cve_file
from patchmine.operators.citations import counted_files
from patchmine.operators.frames import (
    count_non_nulls,
    quoted,
    get_table_shapes,
    union_batches,
)
from patchmine.operators.links import dedupe_links
from patchmine.operators.records import parse_cve_table
from patchmine.operators.skew import hot_keys, salted_join
from patchmine.plans.background import Background
from patchmine.schemas import (
    CORE_TABLES,
    CVE,
    HUNKS,
    PATCHES,
    REPOSITORY,
    TREE_FILES,
    Collection,
)
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Draft, Snapshot, Store

UPSERTED = "cve_upserted"
COLUMN_USE = "column_use"

_BUCKET_KEYS = {CVE: "cve_id", REPOSITORY: "cve_id", TREE_FILES: "path"}


def import_tables(tables: Mapping[str, DataFrame], target: Store) -> Snapshot:
    """Publish plain tables unchanged as a store, bucketed so that later upserts and deletes touch little data."""
    draft = target.draft()
    with Background(target.spark) as background:
        for name, table in tables.items():
            background.run(_write_bucketed_table, draft, name, table)
    return draft.publish(**draft.shapes(*tables))


def compact_store(store: Store) -> Snapshot:
    """Apply all pending merges to their tables, so that no active data file contains a replaced or deleted row."""
    snapshot = store.snapshot()
    draft = snapshot.next_draft()
    pending_tables = [name for name, entry in snapshot.tables.items() if entry.pending]
    with Background(store.spark) as background:
        for name in pending_tables:
            background.run(draft.settle, name)
    return (
        draft.publish(**draft.shapes(*pending_tables)) if pending_tables else snapshot
    )


def upsert_cves(store: Store, feed: DataFrame) -> Snapshot:
    """Upsert the latest valid record for each ``cve_id`` in the feed into the cve table.

    No rows are deleted, and dates are not compared. The ``cve_upserted`` table lists this run's IDs with an
    ``action`` of ``updated`` or ``inserted``, and the report includes both counts.

    Raises ``ValueError`` for a store collected from a tree, whose links would become inconsistent with its records.
    """
    draft = store.draft()
    if TREE_FILES in draft:
        raise ValueError(
            f"{store.root} was collected from a tree; refresh it, so that all its tables follow"
        )
    stored_cves = draft.read(CVE)
    versions = parse_cve_table(
        feed.filter((col("change_type") != "deleted") & is_cve_file("path")), "seq"
    )
    row_struct = struct(
        *[name for name in stored_cves.columns if name in versions.columns]
    )
    latest_records = versions.groupBy("cve_id").agg(
        max_by(row_struct, "seq").alias("row")
    )
    with Scratch(store.spark) as scratch, Background(store.spark) as background:
        incoming_cves, incoming_count = scratch.stage_and_count(
            latest_records.select("row.*")
        )
        incoming_ids = incoming_cves.select("cve_id")
        existing_ids = (
            draft.search(CVE, KeyFilter.of_ids(incoming_ids))
            .select("cve_id")
            .distinct()
            .join(incoming_ids, "cve_id", "left_semi")
        )
        background.run(draft.merge, CVE, incoming_cves, incoming_ids)
        actions = incoming_ids.join(
            existing_ids.withColumn("action", lit("updated")), "cve_id", "left"
        )
        draft.replace(UPSERTED, actions.fillna({"action": "inserted"}))
        updated_count = draft.read(UPSERTED).filter(col("action") == "updated").count()
    return draft.publish(updated=updated_count, inserted=incoming_count - updated_count)


def compact(tables: Collection, target: Store, **other_tables: DataFrame) -> Snapshot:
    """Publish a copy with duplicate links, duplicate commits and orphaned rows removed.

    ``other_tables``, such as those required by a refresh, are copied unchanged. The report includes the row counts of
    the four core tables before and after compaction.
    """
    draft = target.draft()
    with Background(target.spark) as background:
        shapes_future = background.run(get_table_shapes(tables.by_name()).collect)
        hot_urls_future = background.run(hot_keys, tables.patches, "url")
        for name, table in {CVE: tables.cve, **other_tables}.items():
            background.run(_write_bucketed_table, draft, name, table)

        links = dedupe_links(tables.repository).join(
            tables.cve.select("cve_id"), "cve_id", "left_semi"
        )
        _write_bucketed_table(
            draft, REPOSITORY, links.select(*tables.repository.columns)
        )

        cited_urls = draft.read(REPOSITORY).select("url").distinct()
        files = salted_join(
            counted_files(tables.patches),
            cited_urls,
            "url",
            "left_semi",
            hot_urls_future.result(),
        )
        draft.replace(PATCHES, files.select(*tables.patches.columns))

        hunks = tables.hunks.join(
            draft.read(PATCHES).select("file_id"), "file_id", "left_semi"
        )
        draft.replace(HUNKS, hunks.select(*tables.hunks.columns))
    row_counts_before = {
        shape["table_name"]: shape["row_count"] for shape in shapes_future.result()
    }
    return draft.publish(
        **{
            name: {
                "before": row_counts_before[name],
                "after": draft.tables[name].rows_written,
            }
            for name in CORE_TABLES
        }
    )


def drop_empty_columns(tables: Mapping[str, DataFrame], target: Store) -> Snapshot:
    """Publish each table without its all-null columns, skipping tables that have no columns left.

    The ``column_use`` table lists ``table_name``, ``column_name``, ``filled`` and ``kept`` for every column.
    """
    draft = target.draft()
    non_null_counts = union_batches(
        {name: count_non_nulls(table) for name, table in tables.items()}
    )
    draft.replace(
        COLUMN_USE,
        non_null_counts.withColumnRenamed("batch", "table_name").withColumn(
            "kept", col("filled") > 0
        ),
    )
    populated_columns = {
        tuple(row)
        for row in draft.read(COLUMN_USE)
        .filter("kept")
        .select("table_name", "column_name")
        .collect()
    }
    with Background(target.spark) as background:
        for name, table in tables.items():
            if columns := [
                quoted(column)
                for column in table.columns
                if (name, column) in populated_columns
            ]:
                background.run(draft.replace, name, table.select(*columns))
    return draft.publish()


def _write_bucketed_table(draft: Draft, name: str, table: DataFrame) -> None:
    partition_cols = ["id_year"] if name == CVE and "id_year" in table.columns else []
    draft.replace(
        name, table, partition_by=partition_cols, bucket_by=_BUCKET_KEYS.get(name)
    )
