"""Collection job that builds the four core tables from a record tree and commit texts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patchmine.functions.identifiers import is_json_file
from patchmine.operators import diffs
from patchmine.operators.frames import to_single_column_df
from patchmine.operators.links import extract_commit_links
from patchmine.operators.records import (
    TREE_FILE_COLUMNS,
    cve_rows,
    digest_and_parse_files,
    parse_prefiltered_records,
    record_rejects,
)
from patchmine.plans.background import Background
from patchmine.plans.fetch import CommitTextProvider
from patchmine.plans.link_counts import count_links
from patchmine.plans.refresh import (
    TREE_INDEX,
    refresh_from_checkout,
    refresh_from_paths,
)
from patchmine.schemas import (
    COMMIT_LINKS,
    CORE_TABLES,
    CVE,
    HUNKS,
    PATCHES,
    REJECTS,
    REPOSITORY,
    TREE_FILES,
)
from patchmine.sources.json_tree import Checkout, load_checkout_files
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Draft, Snapshot, Store

logger = logging.getLogger(__name__)

MODES = ("full", "incremental", "fresh")


def collect(
    store: Store,
    tree: Checkout,
    texts: CommitTextProvider,
    mode: str = "full",
    run_id: str | None = None,
) -> Snapshot:
    """Ingest a record tree, given as a table or a directory, into the store and publish all tables atomically.

    ``full`` rebuilds the tables, but leaves an existing store unchanged if the tree has no valid records.
    ``fresh`` always rebuilds them and drops every other table in the store. ``incremental``
    processes only changed files, and falls back to a full run if nothing has been collected yet.

    An interrupted run publishes nothing. A full or fresh run restarted with the same ``run_id``
    skips the record tables if they were already completed.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    base_snapshot = store.snapshot()
    if mode == "incremental" and TREE_INDEX.exists_in(base_snapshot):
        return refresh_from_checkout(store, tree, texts)

    draft = base_snapshot.next_draft(fresh=mode == "fresh", run_id=run_id)
    if not draft.resumed:
        write_record_tables(draft, load_checkout_files(store.spark, tree))
        draft.save_progress()
    if mode != "fresh" and CVE in base_snapshot and not draft.tables[CVE].rows_written:
        logger.warning(
            "the tree has no usable record, so %s stays as it is", store.root
        )
        return base_snapshot
    _write_commit_tables(draft, texts)
    return draft.publish(**draft.shapes(*CORE_TABLES, REJECTS))


def collect_changed_paths(
    store: Store, root: str, paths: DataFrame | Sequence[str], texts: CommitTextProvider
) -> Snapshot:
    """Incrementally update a store from the checkout directory ``root``, given the changed paths reported by a pull.

    ``paths`` is a list or a DataFrame with a ``path`` column, relative to ``root``. Only the CVE files among them are
    read; the rest of the checkout is neither listed nor compared. Each listed file is upserted, or deleted if it no
    longer exists. Duplicate and unknown paths are allowed. If nothing has been collected yet, a full run is performed.
    """
    if not TREE_INDEX.exists_in(store.snapshot()):
        return collect(store, root, texts)
    return refresh_from_paths(
        store, root, to_single_column_df(store.spark, "path", paths), texts
    )


def collect_cves(store: Store, tree: DataFrame) -> Snapshot:
    """Publish only the cve table and the rejected records. An existing table is kept if no records are valid."""
    base_snapshot = store.snapshot()
    draft = base_snapshot.next_draft()
    with Scratch(store.spark) as scratch, Background(store.spark) as background:
        records = scratch.stage(parse_prefiltered_records(tree))
        background.run(draft.replace, REJECTS, record_rejects(records))
        rows_written = draft.replace(CVE, cve_rows(records))
    return (
        base_snapshot
        if CVE in base_snapshot and not rows_written
        else draft.publish(**draft.shapes(CVE, REJECTS))
    )


def write_record_tables(draft: Draft, tree: DataFrame, *cve_columns: str) -> None:
    """Write the cve and repository tables, and the file digests that later refreshes use for change detection.

    The tree is read and parsed once. ``cve_columns`` prunes the cve table's columns for jobs that need only links.
    """
    spark = draft.store.spark
    files = tree.filter(is_json_file("path")).select(
        "path", lit(None).cast("bigint").alias("seq"), "content"
    )
    with Scratch(spark) as scratch, Background(spark) as background:
        records = scratch.stage(digest_and_parse_files(files))
        cves = cve_rows(records)
        TREE_INDEX.write(draft, records.select(*TREE_FILE_COLUMNS), background)
        output_cves = cves.select("id_year", *cve_columns) if cve_columns else cves
        background.run(
            draft.replace,
            CVE,
            output_cves,
            partition_by=["id_year"],
            bucket_by="cve_id",
        )
        draft.replace(REPOSITORY, extract_commit_links(cves), bucket_by="cve_id")


def _write_commit_tables(draft: Draft, texts: CommitTextProvider) -> None:
    """Split each cited commit into files and hunks once, however many CVEs cite it, and write the rejects."""
    spark = draft.store.spark
    draft.replace(COMMIT_LINKS, count_links(draft.read(REPOSITORY)))
    cited_urls = draft.read(COMMIT_LINKS).select("url")
    with Scratch(spark) as scratch, Background(spark) as background:
        commits = scratch.stage(diffs.validate_commits(texts(cited_urls)))
        files = diffs.changed_files(commits)
        background.run(draft.replace, HUNKS, diffs.hunk_rows(files))
        background.run(draft.replace, PATCHES, diffs.patch_rows(files))
        rejects = record_rejects(draft.read(TREE_FILES)).union(
            diffs.cited_diff_rejects(cited_urls, commits)
        )
        draft.replace(REJECTS, rejects)
