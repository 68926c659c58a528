"""Reconcile a collected store's derived tables with its cve table, rewriting only the keys that differ.

A refresh trusts the stored digests and link counts, and never reads the stored files or hunks. If a table is rebuilt
in isolation, overwritten or appended to twice, the inconsistency therefore persists until the next full collection.
This job detects such inconsistencies by aggregating narrow projections. It needs no checkout and requests only the
commits it has to split.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from patchmine.functions.identifiers import content_digest, is_cve_file
from patchmine.operators import diffs
from patchmine.operators.digest_tree import (
    FOLDER_KEY,
    aggregate_folder_digests,
    compute_digest_terms,
)
from patchmine.operators.frames import union_by_name
from patchmine.operators.links import LINK_KEY, extract_commit_links
from patchmine.plans.background import Background
from patchmine.plans.fetch import CommitTextProvider
from patchmine.plans.link_counts import count_links
from patchmine.schemas import (
    COMMIT_LINKS,
    CVE,
    HUNKS,
    PATCHES,
    REJECTS,
    REPOSITORY,
    TREE_FILES,
    TREE_FOLDERS,
)
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Draft, Snapshot, Store


def reconcile(store: Store, texts: CommitTextProvider) -> Snapshot:
    """Repair links, link counts, digests, files, hunks and rejected commits, with the cve table as the source of truth.

    Missing link counts and folder digests are backfilled. The report includes the number of keys repaired per table
    and the number of commits split or dropped. Nothing is published if the store is already consistent.

    Raises ``ValueError`` for a store that was not collected from a tree.
    """
    snapshot = store.snapshot()
    if TREE_FILES not in snapshot:
        raise ValueError(
            f"{store.root} was not collected from a tree; compact it instead"
        )
    draft = snapshot.next_draft()
    with Scratch(store.spark) as scratch, Background(store.spark) as background:
        index_future = background.run(_repair_index, draft, scratch)
        report = (
            _repair_links(draft, scratch)
            | _repair_commits(draft, texts, scratch)
            | index_future.result()
        )
    return (
        replace(snapshot, report=report)
        if draft.tables == snapshot.tables
        else draft.publish(**report)
    )


def find_inconsistent_commits(snapshot: Snapshot) -> DataFrame:
    """Return the ``url`` and ``fault`` of every commit whose stored rows are inconsistent with its links.

    A commit is ``uncited`` if it has rows but no link, and ``unsplit`` if it is cited but neither stored nor rejected.
    It is ``damaged`` if it is both stored and rejected, or if its file or hunk positions have gaps or duplicates.
    Missing trailing rows of a commit or file leave no gap and are not detected.
    """
    hunks_by_file = snapshot.read(HUNKS).groupBy(
        "url", col("file_pos").alias("hunk_file")
    )
    projections = [
        snapshot.read(REPOSITORY).selectExpr("url", "true AS cited"),
        snapshot.read(REJECTS)
        .filter("stage = 'diff'")
        .selectExpr("item AS url", "true AS rejected"),
        snapshot.read(PATCHES).select("url", "file_pos"),
        hunks_by_file.agg(expr("count(*) != max(hunk_pos) + 1").alias("misnumbered")),
    ]
    is_stored = expr("count(file_pos) + count(hunk_file) > 0")
    reject_count = count("rejected")
    expected_file_count = zeroifnull(
        greatest(F.max("file_pos"), F.max("hunk_file")) + 1
    )
    is_misnumbered = (count("file_pos") != expected_file_count) | (
        count_if("misnumbered") > 0
    )
    outcome_count = reject_count + is_stored.cast("int")
    fault = (
        when(count("cited") == 0, "uncited")
        .when(outcome_count == 0, "unsplit")
        .when((outcome_count > 1) | is_misnumbered, "damaged")
    )
    return union_by_name(projections).groupBy("url").agg(fault.alias("fault")).dropna()


def _repair_index(draft: Draft, scratch: Scratch) -> dict[str, int]:
    """Reindex each cve row from its content. If a file's cve row is missing, clear its digest so it is read again."""
    cve_entry = struct(
        content_digest("content").alias("digest"), lit("ok").alias("status"), "cve_id"
    )
    non_ok_entry = when(
        ~col("status").eqNullSafe("ok"), struct("digest", "status", "cve_id")
    )
    files = draft.read(TREE_FILES).select("path", "seq", non_ok_entry.alias("other"))
    files = files.join(
        draft.read(CVE).select("path", cve_entry.alias("held")), "path", "full"
    )
    files = files.select("path", "seq", coalesce("held", "other").alias("file")).select(
        "path", "seq", "file.*"
    )
    repaired_file_count = _reconcile_table(draft, TREE_FILES, files, ["path"], scratch)
    folders = aggregate_folder_digests(
        compute_digest_terms(draft.read(TREE_FILES).filter(is_cve_file("path")))
    )
    return {
        TREE_FILES: repaired_file_count,
        TREE_FOLDERS: _reconcile_table(
            draft, TREE_FOLDERS, folders, FOLDER_KEY, scratch
        ),
    }


def _repair_links(draft: Draft, scratch: Scratch) -> dict[str, int]:
    links_repaired = _reconcile_table(
        draft, REPOSITORY, extract_commit_links(draft.read(CVE)), LINK_KEY, scratch
    )
    counts_repaired = _reconcile_table(
        draft, COMMIT_LINKS, count_links(draft.read(REPOSITORY)), ["url"], scratch
    )
    return {REPOSITORY: links_repaired, COMMIT_LINKS: counts_repaired}


def _repair_commits(
    draft: Draft, texts: CommitTextProvider, scratch: Scratch
) -> dict[str, int]:
    """Delete all rows of inconsistent commits and re-split the cited ones, rejecting those without valid text."""
    is_cited = col("fault") != "uncited"
    inconsistent_commits, metrics = scratch.stage_and_measure(
        find_inconsistent_commits(draft),
        commits_split=count_if(is_cited),
        commits_dropped=count_if(~is_cited),
    )
    if any(metrics.values()):
        urls = inconsistent_commits.select("url")
        urls_to_split = inconsistent_commits.filter(is_cited).select("url")
        commits = scratch.stage(diffs.validate_commits(texts(urls_to_split)))
        files = diffs.changed_files(commits)
        stale_urls = inconsistent_commits.filter("fault != 'unsplit'").select("url")
        with Background(draft.store.spark) as background:
            background.run(draft.merge, HUNKS, diffs.hunk_rows(files), stale_urls)
            background.run(draft.merge, PATCHES, diffs.patch_rows(files), stale_urls)
            reject_keys = urls.selectExpr("'diff' AS stage", "url AS item")
            draft.merge(
                REJECTS, diffs.cited_diff_rejects(urls_to_split, commits), reject_keys
            )
    return metrics


def _reconcile_table(
    draft: Draft,
    table_name: str,
    expected: DataFrame,
    key_cols: Sequence[str],
    scratch: Scratch,
) -> int:
    """Sync a table to ``expected``, with exactly one row per key. Return the number of keys that differed."""
    if table_name not in draft:
        return draft.replace(table_name, expected)
    row_struct = struct(*expected.columns)
    sides = [
        expected.select(*key_cols, row_struct.alias("wanted")),
        draft.read(table_name).select(*key_cols, row_struct.alias("stored")),
    ]
    comparison = (
        union_by_name(sides)
        .groupBy(*key_cols)
        .agg(
            F.min("wanted").alias("wanted"),
            F.min("stored").alias("stored"),
            count("stored").alias("copies"),
        )
    )
    mismatches, mismatch_count = scratch.stage_and_count(
        comparison.filter("copies > 1 OR NOT wanted <=> stored").drop("stored")
    )
    if mismatch_count:
        draft.merge(
            table_name,
            mismatches.filter("wanted IS NOT NULL").select("wanted.*"),
            mismatches.select(*key_cols),
        )
    return mismatch_count
