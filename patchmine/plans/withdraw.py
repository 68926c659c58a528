"""Delete CVEs from a store, cascading to their links and any orphaned commits."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from patchmine.operators.frames import to_single_column_df
from patchmine.operators.links import LINK_KEY
from patchmine.plans import link_counts
from patchmine.plans.background import Background
from patchmine.plans.wide_table import WIDE, withdraw_wide_rows
from patchmine.schemas import (
    CORE_TABLES,
    CVE,
    HUNKS,
    PATCHES,
    REJECTS,
    REPOSITORY,
    TREE_FILES,
)
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Draft, Snapshot, Store


def withdraw_cves(store: Store, cve_ids: DataFrame | Sequence[str]) -> Snapshot:
    """Delete the rows and links of the CVEs in ``cve_ids``, a sequence or a DataFrame with a ``cve_id`` column.

    Commits left without links have their files and hunks deleted. All other data is left in place, not rewritten. The
    four core tables and the wide table, if present, are published together, and the report gives their row counts
    before and after. Nothing is published if none of the IDs are stored, for example if they were already withdrawn.

    In a store built by a collection, a withdrawn record stays deleted until its file changes or a full collection runs.
    """
    before = store.snapshot()
    draft = before.next_draft()
    tables = [*CORE_TABLES, WIDE] if WIDE in before else CORE_TABLES
    with Scratch(store.spark) as scratch, Background(store.spark) as background:
        shapes_future = background.run(before.shapes, *tables)
        cve_ids = scratch.stage(
            to_single_column_df(store.spark, "cve_id", cve_ids).distinct()
        )
        if WIDE in before:
            background.run(withdraw_wide_rows, draft, cve_ids, scratch)
        key_filter = KeyFilter.of_ids(cve_ids)
        cves, links = (
            before.search(name, key_filter).join(cve_ids, "cve_id", "left_semi")
            for name in (CVE, REPOSITORY)
        )
        background.run(_delete_records, draft, cves, scratch)
        links = scratch.stage(links.select(*LINK_KEY, "url", lit(-1).alias("links")))
        background.run(draft.delete, REPOSITORY, links.select(*LINK_KEY).distinct())

        counts = scratch.stage(link_counts.apply_link_deltas(before, links))
        background.run(link_counts.merge_counts, draft, counts)
        _delete_commits(draft, counts.filter("links = 0").select("url"), background)

    shapes_before = shapes_future.result()
    shapes_after = draft.shapes(*tables)
    report = {
        name: {
            "before": shapes_before[name]["rows"],
            "after": shapes_after[name]["rows"],
        }
        for name in tables
    }
    return (
        replace(before, report=report)
        if shapes_before == shapes_after
        else draft.publish(**report)
    )


def _delete_records(draft: Draft, cves: DataFrame, scratch: Scratch) -> None:
    if TREE_FILES not in draft:
        draft.delete(CVE, cves.select("cve_id").distinct())
        return
    paths = scratch.stage(cves.select("path"))
    draft.delete(CVE, paths)
    files = draft.search(TREE_FILES, KeyFilter.of_ids(paths)).join(
        paths, "path", "left_semi"
    )
    draft.merge(TREE_FILES, files.withColumn("status", lit("withdrawn")), paths)


def _delete_commits(draft: Draft, urls: DataFrame, background: Background) -> None:
    if "url" in draft.read(HUNKS).columns:
        hunk_keys = urls
    else:
        files = draft.search(PATCHES, KeyFilter.of(urls)).join(urls, "url", "left_semi")
        hunk_keys = files.select("file_id").distinct()
    background.run(draft.delete, HUNKS, hunk_keys)
    background.run(draft.delete, PATCHES, urls)
    if REJECTS in draft:
        background.run(
            draft.delete, REJECTS, urls.selectExpr("'diff' AS stage", "url AS item")
        )
