import pytest

from patchmine.plans import link_counts
from patchmine.plans.collect import collect
from patchmine.plans.fetch import make_table_text_provider
from patchmine.plans.maintenance import import_tables
from patchmine.plans.refresh import refresh_from_feed
from patchmine.plans.wide_table import (
    COLUMNS,
    WIDE,
    build_wide_table,
    collect_wide_table,
)
from patchmine.plans.withdraw import withdraw_cves
from patchmine.schemas import CORE_TABLES, CVE, HUNKS, PATCHES, REPOSITORY, TREE_FOLDERS
from patchmine.sources.store import Store
from tests import samples
from tests.helpers import rows
from tests.samples import change, cve_id, path, record
from tests.test_collection import DIFFS, FILES, SECOND_PATH, B, collect_tables, rebuilt
from tests.test_fields import wide_rows


def test_withdraw_deletes_only_newly_orphaned_commits_without_rewriting_tables(
    spark, store, monkeypatch
):
    links = [("gone", "own"), ("kept", "shared")] * 2 + [
        ("gone", "shared"),
        ("bare", "x"),
    ]
    tables = samples.collection(
        spark,
        cve=[{"cve_id": "gone"}, {"cve_id": "kept"}],
        repository=[
            {"cve_id": cve, "commit_hash": url, "url": url} for cve, url in links
        ],
        patches=[
            {"file_id": url, "url": url} for url in ("own", "shared", "never cited")
        ],
        hunks=[
            {"file_id": file_id, "hunk_pos": 0}
            for file_id in ("own", "shared", "never cited", "no file")
        ],
    )
    before = import_tables(tables.by_name(), store)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(link_counts, "merge_counts", lambda *_: 1 / 0)
        withdraw_cves(store, ["gone"])
    assert store.versions() == [before.version]

    after = withdraw_cves(store, ["gone", "gone", "bare", "KEPT", None])
    assert rows(after.read(CVE), "cve_id") == [("kept",)]
    assert rows(after.read(REPOSITORY), "cve_id", "url") == [("kept", "shared")] * 2
    assert rows(after.read(PATCHES), "url") == [("never cited",), ("shared",)]
    assert rows(after.read(HUNKS), "file_id") == [
        ("never cited",),
        ("no file",),
        ("shared",),
    ]
    assert [tuple(after.report[name].values()) for name in CORE_TABLES] == [
        (2, 1),
        (6, 2),
        (3, 2),
        (4, 3),
    ]
    assert all(
        after.tables[name].rows_written == before.tables[name].rows_written
        for name in CORE_TABLES
    )
    assert all(
        after.folders(name)[0] == before.folders(name)[0] for name in CORE_TABLES
    )
    assert (
        withdraw_cves(store, ["gone"]).version
        == withdraw_cves(store, []).version
        == after.version
    )


def test_refresh_after_withdraw_matches_full_rebuild(spark, store, tmp_path):
    text_provider = make_table_text_provider(
        samples.create_commit_text_df(spark, DIFFS)
    )
    collect(store, samples.tree(spark, FILES), text_provider)
    after = withdraw_cves(store, [cve_id(2), cve_id(3), cve_id(5)])
    assert (
        collect(store, samples.tree(spark, FILES), text_provider, "incremental").version
        == after.version
    )

    restored_files = {path(3): record(3, B)}
    refreshed = refresh_from_feed(
        store,
        samples.feed(spark, change(1, path(3), restored_files[path(3)])),
        text_provider,
    )
    remaining_files = {
        name: text
        for name, text in FILES.items()
        if name not in (path(2), path(5), SECOND_PATH)
    } | restored_files
    assert collect_tables(refreshed) | {TREE_FOLDERS: None} == rebuilt(
        spark, tmp_path, remaining_files, text_provider
    ) | {TREE_FOLDERS: None}


def test_withdraw_drops_wide_table_row_and_unused_column_without_rewrite(
    spark, store, tmp_path
):
    files = {path(1): record(1, B, size=1), path(2): record(2, B, size=2, own="x")}
    import_tables(
        samples.collection(spark, cve=[{"cve_id": cve_id(1)}]).by_name(), store
    )
    before = build_wide_table(store, samples.tree(spark, files))
    after = withdraw_cves(store, [cve_id(2)])
    assert (
        after.report[WIDE] == {"before": 2, "after": 1}
        and after.folders(WIDE)[0] == before.folders(WIDE)[0]
    )

    expected = build_wide_table(
        Store(spark, str(tmp_path / "fresh")),
        samples.tree(spark, {path(1): files[path(1)]}),
    )
    assert wide_rows(after) == wide_rows(expected) and rows(
        after.read(COLUMNS)
    ) == rows(expected.read(COLUMNS))
    assert (
        collect_wide_table(store, samples.tree(spark, files)).version == after.version
    )
