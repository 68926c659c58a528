"""Tests that reconciliation repairs deliberately inconsistent stores so that they match a full rebuild."""

import pytest

from patchmine.plans.collect import collect, collect_cves
from patchmine.plans.fetch import make_table_text_provider
from patchmine.plans.reconcile import find_inconsistent_commits, reconcile
from patchmine.plans.refresh import refresh_from_feed
from patchmine.plans.withdraw import withdraw_cves
from patchmine.schemas import (
    COMMIT_LINKS,
    HUNKS,
    PATCHES,
    REJECTS,
    REPOSITORY,
    TREE_FOLDERS,
)
from tests import samples
from tests.helpers import list_data_files, rows
from tests.samples import change, cve_id, make_single_file_diff, path, record
from tests.test_collection import (
    ABSENT,
    BROKEN,
    DIFFS,
    FILES,
    A,
    B,
    C,
    D,
    E,
    collect_tables,
    rebuilt,
)


@pytest.fixture(scope="module")
def texts(spark):
    return make_table_text_provider(
        samples.create_commit_text_df(
            spark, DIFFS | {B: make_single_file_diff("b.py", hunks=3)}
        )
    )


def test_reconcile_is_noop_on_refreshed_store(spark, store, texts):
    collect(store, samples.tree(spark, FILES), texts)
    refresh_from_feed(
        store,
        samples.feed(spark, change(1, path(3), None), change(2, path(8), record(8, D))),
        texts,
    )
    version = withdraw_cves(store, [cve_id(4)]).version
    files = list_data_files(store.root)
    reconciled = reconcile(store, texts)
    assert (
        reconciled.version == version
        and not any(reconciled.report.values())
        and list_data_files(store.root) == files
    )


def test_reconcile_repairs_missing_and_duplicate_rows_and_rebuilds_missing_tables(
    spark, store, texts
):
    baseline = collect(store, samples.tree(spark, FILES), texts)
    draft = store.draft()
    draft.append(PATCHES, baseline.read(PATCHES).filter(f"url = '{A}'"))
    draft.replace(HUNKS, baseline.read(HUNKS).filter("hunk_pos != 1"))
    draft.replace(REJECTS, baseline.read(REJECTS).filter(f"item != '{BROKEN}'"))
    draft.replace(
        REPOSITORY, baseline.read(REPOSITORY).filter(f"url NOT IN ('{C}', '{ABSENT}')")
    )
    draft.append(REPOSITORY, baseline.read(REPOSITORY).filter(f"url = '{E}'"))
    del draft.tables[COMMIT_LINKS], draft.tables[TREE_FOLDERS]
    expected_issues = {
        A: "damaged",
        B: "damaged",
        BROKEN: "unsplit",
        C: "uncited",
        ABSENT: "uncited",
    }
    assert dict(rows(find_inconsistent_commits(draft.publish()))) == expected_issues

    reconciled = reconcile(store, texts)
    assert (
        reconciled.report[REPOSITORY],
        reconciled.report["commits_split"],
        reconciled.report["commits_dropped"],
    ) == (3, 3, 0)
    assert collect_tables(reconciled) == collect_tables(baseline)


def test_reconcile_syncs_tables_with_rebuilt_cve_table_and_allows_incremental_refresh(
    spark, store, texts, tmp_path
):
    old_files = {path(1): record(1, A), path(2): record(2, B), path(3): record(3, C)}
    new_files = {path(1): record(1, A), path(3): record(3, A, D), path(4): record(4, D)}
    collect(store, samples.tree(spark, old_files), texts)
    collect_cves(store, samples.tree(spark, new_files))

    requested_urls = []
    reconciled = reconcile(
        store, lambda urls: requested_urls.extend(rows(urls)) or texts(urls)
    )
    assert requested_urls == [(D,)] and reconciled.report["commits_dropped"] == 2

    latest_files = new_files | {path(2): record(2, B), path(4): record(4, E)}
    refreshed = collect(store, samples.tree(spark, latest_files), texts, "incremental")
    assert refreshed.report["changed_files"] == 2
    assert collect_tables(refreshed) == rebuilt(spark, tmp_path, latest_files, texts)


def test_reconcile_raises_on_uncollected_store(store, texts):
    with pytest.raises(ValueError, match="not collected"):
        reconcile(store, texts)
