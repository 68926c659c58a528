"""Split commit texts into the patch and hunk tables, whether or not a CVE cites them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from patchmine.operators import diffs
from patchmine.operators.frames import union_by_name
from patchmine.plans.background import Background
from patchmine.schemas import HUNKS, PATCHES, REJECTS
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Snapshot, Store

_ROW_BUILDERS = {HUNKS: diffs.hunk_rows, PATCHES: diffs.patch_rows}


def split_commits(
    store: Store, commit_text: DataFrame, tables: Sequence[str] = (HUNKS, PATCHES)
) -> Snapshot:
    """Overwrite the selected tables with these commits' rows, and the rejects table with their invalid diffs.

    Each table is written in one pass without a shuffle. Revalidating a diff is cheaper than staging it.
    """
    draft = store.draft()
    commits = diffs.validate_commits(commit_text)
    with Background(store.spark) as background:
        background.run(draft.replace, REJECTS, diffs.diff_rejects(commits))
        files = diffs.changed_files(commits)
        for name in tables:
            background.run(draft.replace, name, _ROW_BUILDERS[name](files))
    return draft.publish(**draft.shapes(*tables, REJECTS))


def add_commits(store: Store, commit_text: DataFrame) -> Snapshot:
    """Append the files and hunks of commits not yet in the store, and quarantine invalid diffs.

    Commits that are already stored are skipped, and previously rejected ones are revalidated.
    """
    draft = store.draft()
    new_commits = diffs.extract_message_and_diff(commit_text).dropDuplicates(["url"])
    if PATCHES in draft:
        incoming_urls = commit_text.select("url").distinct()
        stored_commits = (
            draft.search(PATCHES, KeyFilter.of(incoming_urls))
            .filter("file_pos = 0")
            .join(incoming_urls, "url", "left_semi")
        )
        new_commits = new_commits.join(stored_commits, "url", "left_anti")
    with Scratch(store.spark) as scratch, Background(store.spark) as background:
        commits, commit_count = scratch.stage_and_count(
            diffs.validate_commits(new_commits)
        )
        files = diffs.changed_files(commits)
        for name, build_rows in _ROW_BUILDERS.items():
            background.run(draft.append, name, build_rows(files))
        rejects = diffs.diff_rejects(commits)
        draft.declare(REJECTS, rejects.schema)
        stale_rejects = draft.read(REJECTS).join(
            commits.selectExpr("url AS item"), "item", "left_semi"
        )
        draft.merge(REJECTS, rejects, stale_rejects.select("stage", "item"))
    return draft.publish(commits=commit_count)


def split_summary(snapshot: Snapshot) -> DataFrame:
    """Aggregate the stored rows into each commit's ``status`` and counts of ``files``, ``hunks`` and ``body_lines``."""
    commit_rows = union_by_name(
        [
            snapshot.read(PATCHES).select("url", "file_pos"),
            snapshot.read(HUNKS).select("url", "hunk_length"),
            snapshot.read(REJECTS).selectExpr("item AS url", "reason"),
        ]
    )
    return commit_rows.groupBy("url").agg(
        coalesce(F.max("reason"), lit("ok")).alias("status"),
        count("file_pos").alias("files"),
        count("hunk_length").alias("hunks"),
        coalesce(F.sum("hunk_length"), lit(0)).alias("body_lines"),
    )
