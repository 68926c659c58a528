import pytest

from patchmine.plans.collect import collect, collect_cves
from patchmine.plans.fetch import make_table_text_provider
from patchmine.plans.refresh import classify_cve_changes, refresh_from_feed
from patchmine.schemas import (
    COMMIT_LINKS,
    CORE_TABLES,
    CVE,
    HUNKS,
    REJECTS,
    REPOSITORY,
    TREE_FOLDERS,
)
from patchmine.sources.store import Store, save_table
from tests import samples
from tests.helpers import rows
from tests.samples import change, commit_url, make_single_file_diff, path, record

A, B, C, D, E, BROKEN, ABSENT = map(commit_url, "abcde01")
DIFFS = {
    A: make_single_file_diff("a.c", hunks=2),
    B: make_single_file_diff("b.py"),
    C: make_single_file_diff("c.go"),
    D: make_single_file_diff("d.js"),
    E: make_single_file_diff("e.rb"),
    BROKEN: "<html>gone</html>",
}
SECOND_PATH = "review/CVE-2020-0000005.json"

# The last record is intentionally truncated to produce malformed JSON.
FILES = {
    path(1): record(1, A),
    path(2): record(2, A, BROKEN),
    path(3): record(3, B, ABSENT),
    path(4): record(4, C),
    path(5): record(5, E + "#first"),
    SECOND_PATH: record(5, "https://tracker.example/5", E),
    path(6): record(6, "https://tracker.example/6"),
    path(7): record(7, A)[:-2],
}


@pytest.fixture
def texts(spark):
    return make_table_text_provider(samples.create_commit_text_df(spark, DIFFS))


def collect_tables(snapshot):
    return {
        name: rows(snapshot.read(name))
        for name in (*CORE_TABLES, REJECTS, COMMIT_LINKS, TREE_FOLDERS)
    }


def rebuilt(spark, tmp_path, files, texts):
    return collect_tables(
        collect(
            Store(spark, str(tmp_path / "rebuilt")), samples.tree(spark, files), texts
        )
    )


def unavailable(urls):
    raise ConnectionError("no texts today")


def test_interrupted_collection_publishes_nothing_and_resumes(spark, store, texts):
    with pytest.raises(ConnectionError):
        collect(store, samples.tree(spark, FILES), unavailable, run_id="nightly")
    assert store.versions() == []

    # Resume with an empty tree to verify that the record tables are reused from the first attempt.
    resumed = collect(store, samples.tree(spark, {}), texts, run_id="nightly")
    assert {name: stats["rows"] for name, stats in resumed.report.items()} == {
        "cve": 6,
        "repository": 7,
        "patch_collection": 4,
        "hunk_collection": 5,
        "rejects": 3,
    }
    assert rows(resumed.read(REJECTS)) == [
        ("diff", BROKEN, "no_file"),
        ("diff", ABSENT, "not_fetched"),
        ("record", path(7), "malformed"),
    ]


def test_only_fresh_mode_clears_store(spark, store, texts):
    save_table(store, "notes", samples.tree(spark, {"a": "b"}))
    initial = collect(
        store, samples.tree(spark, {path(1): record(1, A)}), texts, "incremental"
    )
    assert initial.read(HUNKS).count() == 2 and "notes" in initial
    assert (
        collect(store, samples.tree(spark, {}), texts, "full").version
        == initial.version
    )
    fresh = collect(store, samples.tree(spark, {}), texts, "fresh")
    assert not any(collect_tables(fresh).values()) and "notes" not in fresh


def test_refresh_matches_rebuild_despite_failures_replays_and_late_data(
    spark, store, texts, tmp_path
):
    before = collect(store, samples.tree(spark, FILES), texts)
    edits = {
        path(1): record(1, D),
        path(3): None,
        path(4): record(4, "https://tracker.example/4"),
        path(5): None,
        path(6): record(6, A)[:-2],
        path(7): record(7, A, BROKEN),
        path(8): record(8, D),
        path(9): None,
    }
    changes = [change(10 + index, *edit) for index, edit in enumerate(edits.items())]
    ignored_changes = [
        change(1, path(1), record(1, C)),
        change(99, "cves/delta.json", record(99, C)),
    ]
    batch_df = samples.feed(spark, *changes, *changes, *ignored_changes)

    with pytest.raises(ConnectionError):
        refresh_from_feed(store, batch_df, unavailable)
    assert store.snapshot().tables == before.tables

    requested_urls = []
    after = refresh_from_feed(
        store, batch_df, lambda urls: requested_urls.extend(rows(urls)) or texts(urls)
    )
    files = {name: content for name, content in {**FILES, **edits}.items() if content}
    assert collect_tables(after) == rebuilt(spark, tmp_path, files, texts)
    assert requested_urls == [(BROKEN,), (D,)]
    assert all(
        after.folders(name)[0] == before.folders(name)[0] for name in CORE_TABLES
    )

    late_edit_of_deleted_record = samples.feed(spark, change(2, path(3), record(3, B)))
    assert (
        refresh_from_feed(
            store, batch_df.union(late_edit_of_deleted_record), texts
        ).version
        == after.version
    )


def test_incremental_collection_applies_checkout_changes_and_newly_fetched_texts(
    spark, store, texts, tmp_path, monkeypatch
):
    # Force the code path for batches that are too large to broadcast.
    monkeypatch.setattr("patchmine.plans.refresh.MAX_BROADCAST_KEYS", 0)
    ignored_path = "cves/2020/cve-2020-0000010.json"
    before = collect(
        store, samples.tree(spark, {**FILES, ignored_path: record(10, C)}), texts
    )
    files = {**FILES, path(1): record(11, A), path(6): record(6, D)}
    del files[path(4)]
    updated_texts = make_table_text_provider(
        samples.create_commit_text_df(
            spark, {**DIFFS, ABSENT: make_single_file_diff("late.c")}
        )
    )

    after = collect(store, samples.tree(spark, files), updated_texts, "incremental")
    assert collect_tables(after) == rebuilt(
        spark, tmp_path, {**files, ignored_path: record(10, C)}, updated_texts
    )
    assert ("late.c",) in rows(after.read(HUNKS), "file_path")
    actions = dict(rows(classify_cve_changes(before, after)))
    assert (actions[path(1)], actions[path(2)], actions[path(6)]) == (
        "updated",
        "kept",
        "inserted",
    )
    assert len(actions) == after.read(CVE).count()
    assert (samples.cve_id(1),) not in rows(after.read(REPOSITORY), "cve_id")
    assert (
        collect(store, samples.tree(spark, files), updated_texts, "incremental").version
        == after.version
    )


def test_collect_rejects_unknown_mode(spark, store, texts):
    with pytest.raises(ValueError, match="mode"):
        collect(store, samples.tree(spark, {}), texts, "append")


def test_collect_cves_quarantines_malformed_records_and_preserves_table_on_empty_input(
    spark, store
):
    snapshot = collect_cves(store, samples.tree(spark, FILES))
    assert rows(snapshot.read(REJECTS)) == [("record", path(7), "malformed")]
    assert collect_cves(store, samples.tree(spark, {})).read(CVE).count() == 6
