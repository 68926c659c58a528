"""Incremental refresh of a collected store from changed record files.

Only the changed files are parsed, only their CVEs are relinked, and only commits that gain their first or lose their
last link are written. Record and link lookups are pruned to the buckets of the batch's IDs, stored link counts
determine which commits to add or delete, and the stored files and hunks are never read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit, when

from patchmine.operators import diffs
from patchmine.operators.links import LINK_KEY, extract_commit_links
from patchmine.operators.records import (
    TREE_FILE_COLUMNS,
    cve_rows,
    digest_and_parse_files,
    record_rejects,
)
from patchmine.plans import link_counts
from patchmine.plans.background import Background
from patchmine.plans.fetch import (
    CommitTextProvider,
    fetch_commits,
    make_table_text_provider,
)
from patchmine.plans.file_index import FileIndex
from patchmine.schemas import (
    CVE,
    HUNKS,
    PATCHES,
    REJECTS,
    REPOSITORY,
    TREE_FILES,
    TREE_FOLDERS,
)
from patchmine.sources.json_tree import Checkout
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.responses import ResponseSource
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import MAX_BROADCAST_KEYS, Draft, Snapshot, Store

TREE_INDEX = FileIndex(TREE_FILES, TREE_FOLDERS)


def refresh_from_feed(
    store: Store,
    feed: DataFrame,
    texts: CommitTextProvider,
    retry_rejected: bool = False,
) -> Snapshot:
    """Merge a change feed batch. The highest ``seq`` seen so far wins for each path, so replays are idempotent."""
    snapshot = store.snapshot()
    return _apply_file_changes(
        snapshot, TREE_INDEX.changes_in_feed(snapshot, feed), texts, retry_rejected
    )


def refresh_from_checkout(
    store: Store, tree: Checkout, texts: CommitTextProvider, retry_rejected: bool = True
) -> Snapshot:
    """Merge the CVE files whose digests differ between a checkout and the store's file index.

    With ``retry_rejected``, cited commits that previously had no valid text are looked up again.
    """
    snapshot = store.snapshot()
    with Scratch(store.spark) as scratch:
        return _apply_file_changes(
            snapshot,
            TREE_INDEX.changes_in_checkout(snapshot, tree, scratch),
            texts,
            retry_rejected,
        )


def refresh_from_paths(
    store: Store,
    root: str,
    paths: DataFrame,
    texts: CommitTextProvider,
    retry_rejected: bool = False,
) -> Snapshot:
    """Merge the CVE files listed in the ``path`` column of ``paths``, read from the checkout folder ``root``."""
    snapshot = store.snapshot()
    return _apply_file_changes(
        snapshot,
        TREE_INDEX.changes_at_paths(snapshot, root, paths),
        texts,
        retry_rejected,
    )


def refetch_rejected(
    store: Store, source: ResponseSource, cache: Store | None = None, waves: int = 1
) -> Snapshot:
    """Refetch every rejected commit and append the files and hunks of those that are now valid.

    The rest stay rejected with an updated reason, and nothing is published if no status changes. The responses
    overwrite these commits' entries in ``cache``, so a later full collection uses them too.
    """
    snapshot = store.snapshot()
    draft = snapshot.next_draft()
    previous_statuses = (
        snapshot.read(REJECTS)
        .filter("stage = 'diff'")
        .selectExpr("item AS url", "reason AS status")
    )
    urls = previous_statuses.select("url")
    with Scratch(store.spark) as scratch, Background(store.spark) as background:
        texts = fetch_commits(
            cache or Store(store.spark, scratch.new_path()),
            urls,
            source,
            waves=waves,
            anew=True,
        )
        commits = scratch.stage(
            diffs.validate_commits(make_table_text_provider(texts)(urls))
        )
        status_changes = commits.join(previous_statuses, ["url", "status"], "left_anti")
        if status_changes.isEmpty():
            return snapshot
        files = diffs.changed_files(commits)
        hunks_future = background.run(draft.append, HUNKS, diffs.hunk_rows(files))
        patches_future = background.run(draft.append, PATCHES, diffs.patch_rows(files))
        draft.merge(
            REJECTS,
            diffs.diff_rejects(status_changes),
            status_changes.selectExpr("'diff' AS stage", "url AS item"),
        )
    return draft.publish(
        new_files=patches_future.result(), new_hunks=hunks_future.result()
    )


def classify_cve_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the ``path`` of every cve row in ``after`` with an ``action`` of ``inserted``, ``updated`` or ``kept``."""

    def read_digests(snapshot: Snapshot, alias: str) -> DataFrame:
        return (
            snapshot.read(TREE_FILES)
            .filter(col("status") == "ok")
            .select("path", col("digest").alias(alias))
        )

    action = (
        when(col("old").isNull(), "inserted")
        .when(col("old") != col("new"), "updated")
        .otherwise("kept")
    )
    return (
        read_digests(after, "new")
        .join(read_digests(before, "old"), "path", "left")
        .select("path", action.alias("action"))
    )


def merge_records(
    draft: Draft,
    records: DataFrame,
    record_count: int,
    scratch: Scratch,
    background: Background,
) -> DataFrame:
    """Merge parsed files into the cve, repository and tree tables, and return the link deltas.

    The result contains every affected CVE's previous links with ``links`` set to -1 and its new links with +1.
    """
    TREE_INDEX.merge(draft, records.select(*TREE_FILE_COLUMNS, "former"), background)

    # Each file has at most two IDs: previous and new. If there are too many to broadcast, stage them so that
    # Spark can split skewed partitions in the joins below.
    affected_ids = (
        records.select(explode(array("cve_id", "former.cve_id")).alias("cve_id"))
        .dropna()
        .distinct()
    )
    id_filter = KeyFilter.of_ids(affected_ids)
    affected_ids = (
        broadcast(affected_ids)
        if 2 * record_count <= MAX_BROADCAST_KEYS
        else scratch.stage(affected_ids)
    )
    stored_links_future = background.run(draft.search, REPOSITORY, id_filter)
    stored_cves = draft.search(CVE, id_filter)
    changed_paths = records.select("path")
    incoming_cves = cve_rows(records).select(*stored_cves.columns)
    background.run(
        draft.merge,
        CVE,
        incoming_cves,
        records.filter("former.status = 'ok'").select("path"),
    )

    # An ID can appear under multiple paths, so include its unchanged rows when rebuilding its links.
    current_cves = (
        stored_cves.join(affected_ids, "cve_id", "left_semi")
        .join(changed_paths, "path", "left_anti")
        .unionByName(incoming_cves)
    )
    old_links = (
        stored_links_future.result()
        .join(affected_ids, "cve_id", "left_semi")
        .withColumn("links", lit(-1))
    )
    link_deltas = scratch.stage(
        old_links.unionByName(
            extract_commit_links(current_cves).withColumn("links", lit(1))
        )
    )
    new_links = link_deltas.filter("links > 0").drop("links")
    old_keys = link_deltas.filter("links < 0").select(*LINK_KEY)
    background.run(draft.merge, REPOSITORY, new_links, old_keys)
    return link_deltas


def _apply_file_changes(
    snapshot: Snapshot,
    changed_files: DataFrame,
    texts: CommitTextProvider,
    retry_rejected: bool,
) -> Snapshot:
    """Apply the ``changed_files`` detected by ``TREE_INDEX`` and publish the result, unless the refresh is a no-op."""
    spark = snapshot.store.spark
    draft = snapshot.next_draft()
    with Scratch(spark) as scratch, Background(spark) as background:
        records, changed_file_count = scratch.stage_and_count(
            digest_and_parse_files(changed_files)
        )
        if not changed_file_count and not retry_rejected:
            return snapshot
        link_deltas = merge_records(
            draft, records, changed_file_count, scratch, background
        ).select("url", "links")
        if retry_rejected:
            link_deltas = link_deltas.union(
                snapshot.read(REJECTS)
                .filter("stage = 'diff'")
                .selectExpr("item AS url", "0 AS links")
            )
        counts = scratch.stage(
            link_counts.apply_link_deltas(snapshot, link_deltas).filter(
                "links != earlier_links OR rejected"
            )
        )
        background.run(link_counts.merge_counts, draft, counts)
        rows_written = _merge_commits(draft, counts, records, texts, scratch)
    if not changed_file_count and not rows_written["new_files"]:
        return snapshot
    return draft.publish(changed_files=changed_file_count, **rows_written)


def _merge_commits(
    draft: Draft,
    counts: DataFrame,
    records: DataFrame,
    texts: CommitTextProvider,
    scratch: Scratch,
) -> dict[str, int]:
    """Split newly cited commits, delete orphaned ones, and update the rejects for all processed records and commits."""
    is_cited = expr("links > 0")
    is_stored = expr("earlier_links > 0 AND NOT rejected")
    pending_commits = counts.filter(~(is_cited & is_stored))
    urls_to_split = pending_commits.filter(is_cited).select("url")
    orphaned_urls = pending_commits.filter(is_stored).select("url")
    commits = scratch.stage(diffs.validate_commits(texts(urls_to_split)))
    files = diffs.changed_files(commits)
    with Background(draft.store.spark) as background:
        hunks_future = background.run(
            draft.merge, HUNKS, diffs.hunk_rows(files), orphaned_urls
        )
        patches_future = background.run(
            draft.merge, PATCHES, diffs.patch_rows(files), orphaned_urls
        )
        rejects = record_rejects(records).union(
            diffs.cited_diff_rejects(urls_to_split, commits)
        )
        processed_keys = records.selectExpr("'record' AS stage", "path AS item").union(
            pending_commits.selectExpr("'diff'", "url")
        )
        reject_count = draft.merge(REJECTS, rejects, processed_keys)
    return {
        "new_files": patches_future.result(),
        "new_hunks": hunks_future.result(),
        "rejects": reject_count,
    }
