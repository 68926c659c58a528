import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from patchmine.sources import store as store_module
from patchmine.sources.filesystem import FileSystem
from patchmine.sources.scratch import Scratch, get_shared_folder
from patchmine.sources.store import Store, save_table
from tests.helpers import create_df, rows

SCHEMA = "key string, value int"


def table(spark, *values):
    return create_df(spark, SCHEMA, values)


def keys(spark, *key_values):
    return create_df(spark, "key string", [(key,) for key in key_values])


def test_save_modes(spark, store):
    assert save_table(store, "t", table(spark)) == 0
    assert store.versions() == []
    save_table(store, "t", table(spark, ("a", 1)), incremental=True)
    save_table(store, "t", table(spark, ("b", 2)))
    save_table(store, "t", table(spark, ("b", 2), ("c", None)), incremental=True)
    save_table(store, "t", table(spark))
    assert rows(store.read("t")) == [("b", 2), ("b", 2), ("c", None)]
    assert store.read("t", ["value"]).dtypes == [("value", "int")]
    assert rows(store.snapshot(1).read("t")) == [("a", 1)]


def test_writes_are_invisible_until_published(spark, store):
    draft = store.draft()
    draft.replace("t", table(spark, ("a", 1)))
    with pytest.raises(LookupError):
        store.read("t")
    draft.publish(note="first")
    assert store.snapshot().report == {"note": "first"}


def test_second_concurrent_writer_fails_to_publish(spark, store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.replace("t", table(spark, ("a", 1)))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert rows(store.read("t")) == [("a", 1)]


@pytest.mark.parametrize("limits", [{"MAX_FOLDERS": 3}, {"MAX_BROADCAST_KEYS": 4}])
def test_merges_match_in_memory_reference_and_are_compacted_at_limits(
    spark, store, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(store_module, name, limit)
    rng, expected, draft = random.Random(1), [], store.draft()
    for step in range(8):
        replaced_keys = rng.sample("abcde", 2) if step % 4 != 3 else []
        new_rows = [(rng.choice("abcde"), step) for _ in range(3)]
        draft.merge(
            "t",
            table(spark, *new_rows),
            keys(spark, *replaced_keys) if replaced_keys else None,
        )
        expected = sorted(
            [row for row in expected if row[0] not in replaced_keys] + new_rows
        )
        assert rows(draft.read("t")) == expected
        assert (
            "hashpartitioning"
            not in draft.read("t")._jdf.queryExecution().executedPlan().toString()
        )
    assert len(draft.folders("t")) < 8


def test_appends_are_compacted_without_rewriting_large_folders(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 4)
    draft = store.draft()
    for size in (5, 1000):
        draft.append("t", spark.range(size).coalesce(1))
    large_folders = draft.folders("t")
    for _ in range(9):
        draft.append("t", spark.range(1).coalesce(1))
        assert draft.folders("t")[:2] == large_folders and len(draft.folders("t")) <= 4
    assert draft.read("t").count() == draft.shapes("t")["t"]["rows"] == 1014


def test_allows_new_columns_and_merge_keys_but_rejects_type_changes(spark, store):
    draft = store.draft()
    draft.replace("t", table(spark, ("a", 1), ("b", 2), ("c", 3)))
    draft.merge(
        "t",
        create_df(spark, "key string, extra string", [("a", "x")]),
        keys(spark, "a"),
    )
    draft.merge("t", table(spark), create_df(spark, "value int", [(2,)]))
    assert rows(draft.read("t")) == [("a", None, "x"), ("c", 3, None)]
    with pytest.raises(ValueError, match="stored as int"):
        draft.append("t", create_df(spark, "value string", [("x",)]))


def test_unused_folders_excludes_recent_versions_and_open_drafts(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store"))
    for value in range(3):
        save_table(store, "t", table(spark, ("a", value)))
    store.draft().replace("t", table(spark, ("a", 9)))
    assert store.unused_folders(keep_versions=2) == store.snapshot(1).folders("t")


def test_scratch_tables_are_staged_in_shared_folder_and_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        staged_df, count = scratch.stage_and_count(table(spark, ("a", 1)))
        file = staged_df.inputFiles()[0]
        assert count == 1 and get_shared_folder(spark).removeprefix("file:") in file
    assert not Path(file.removeprefix("file://")).exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_non_scratch_folder_is_never_deleted(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        fs.make_folder(str(tmp_path), delete_on_exit=True)
    fs.delete_early(str(tmp_path))
    assert tmp_path.exists()
