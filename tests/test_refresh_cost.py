"""Tests that a refresh reads only the files affected by a change. Files it must skip are corrupted or removed."""

import pytest
from pyspark.sql import functions as F

from patchmine.operators import changes, digest_tree
from patchmine.plans.collect import collect, collect_changed_paths
from patchmine.plans.fetch import make_table_text_provider
from patchmine.plans.refresh import TREE_INDEX, refresh_from_feed
from patchmine.schemas import COMMIT_LINKS, CVE, HUNKS, PATCHES
from patchmine.sources.json_tree import convert_json_tree_to_parquet
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Store
from tests import samples
from tests.helpers import (
    list_data_files,
    create_df,
    get_plan_metrics,
    rows,
    settings,
    unreadable,
)
from tests.samples import change, commit_url, make_single_file_diff, record
from tests.test_collection import collect_tables, rebuilt

A, B, C = map(commit_url, "abc")


@pytest.fixture(scope="module")
def texts(spark):
    return make_table_text_provider(
        samples.create_commit_text_df(
            spark, {url: make_single_file_diff(f"{url[-1]}.c") for url in (A, B, C)}
        )
    )


def make_records(year: int, count: int, url: str) -> dict[str, str]:
    cve_ids = [f"CVE-{year}-{number:04d}" for number in range(count)]
    return {
        f"cves/{year}/{cve_id[-4]}xxx/{cve_id}.json": record(
            0, url, metadata={"cveId": cve_id}
        )
        for cve_id in cve_ids
    }


def write_tree(root, files: dict[str, str]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(content)
    return str(root)


def test_large_batch_of_recent_ids_skips_most_files_and_matches_rebuild(
    spark, store, texts, tmp_path
):
    old_records = {
        path: content
        for year in range(2004, 2024)
        for path, content in make_records(year, 20, A).items()
    }
    collect(
        store, samples.tree(spark, old_records | make_records(2024, 4_000, B)), texts
    )
    edits = make_records(2024, 5_000, C)
    files = list_data_files(store.root)
    batch_df = samples.feed(
        spark, *(change(seq, *edit) for seq, edit in enumerate(edits.items()))
    )

    old_bucket_files = {
        file
        for file in files
        if "_bucket=" in str(file) and "_bucket=2024" not in str(file)
    }
    skipped_files = (
        old_bucket_files
        | list_data_files(f"{store.root}/{PATCHES}")
        | list_data_files(f"{store.root}/{HUNKS}")
    )
    assert len(skipped_files) > 0.85 * len(files)
    with unreadable(skipped_files):
        after = refresh_from_feed(store, batch_df, texts)
        assert refresh_from_feed(store, batch_df, texts).version == after.version
    assert rows(after.read(COMMIT_LINKS)) == [(A, 400), (C, 5_000)]
    assert collect_tables(after) == rebuilt(spark, tmp_path, old_records | edits, texts)


def test_collect_changed_paths_ingests_only_listed_files(spark, store, texts, tmp_path):
    files = {**make_records(2020, 4, A), "cves/lower-case.json": record(9, A)}
    edited, removed, unlisted, unchanged, non_record = files
    collect_changed_paths(store, write_tree(tmp_path / "old", files), [], texts)

    added = make_records(2021, 1, C)
    expected = (
        {path: files[path] for path in (unlisted, unchanged, non_record)}
        | added
        | {edited: record(1, B)}
    )
    root = write_tree(
        tmp_path / "new", expected | {unlisted: record(2, B), non_record: record(9, B)}
    )
    listed_paths = [
        edited,
        edited,
        removed,
        unchanged,
        non_record,
        *added,
        "CVE-unknown.json",
        f"../old/{removed}",
        None,
    ]
    after = collect_changed_paths(store, root, listed_paths, texts)
    assert after.report["changed_files"] == 3
    assert collect_tables(after) == rebuilt(spark, tmp_path, expected, texts)
    assert (
        collect_changed_paths(store, root, listed_paths, texts).version == after.version
    )


@pytest.fixture(scope="module")
def two_checkouts(spark, texts, tmp_path_factory):
    """Return a snapshot of ten folders, a later checkout with two of them changed, and the changed files."""
    base_dir = tmp_path_factory.mktemp("checkouts")
    files = {
        path: content
        for year in range(2010, 2020)
        for path, content in make_records(year, 30, A).items()
    }
    before = collect(
        Store(spark, str(base_dir / "store")), samples.tree(spark, files), texts
    )
    edits = make_records(2019, 2, B) | dict.fromkeys(make_records(2018, 1, A))
    return (
        before,
        write_tree(
            base_dir / "new",
            {path: text for path, text in (files | edits).items() if text},
        ),
        edits,
    )


def test_unchanged_folders_are_pruned_from_join_and_second_read(
    spark, two_checkouts, monkeypatch
):
    before, root, edits = two_checkouts
    join_inputs = []
    original_differing_files = changes.differing_files
    monkeypatch.setattr(
        changes,
        "differing_files",
        lambda *dfs: join_inputs.extend(dfs) or original_differing_files(*dfs),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), Scratch(
        spark
    ) as scratch:
        changed_df = TREE_INDEX.changes_in_checkout(before, root, scratch).select(
            "path", "content"
        )
        assert dict(changed_df.collect()) == edits
        assert [df.count() for df in join_inputs] == [60, 59]
        assert get_plan_metrics(
            changed_df, "ArrowEvalPython", "pythonNumRowsReceived"
        ) == [len(edits)]


def test_parquet_checkout_rescan_skips_most_unchanged_rows(
    spark, two_checkouts, tmp_path
):
    before, root, edits = two_checkouts
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), Scratch(
        spark
    ) as scratch:
        convert_json_tree_to_parquet(spark, root, str(tmp_path / "packed"))
        changed_df = TREE_INDEX.changes_in_checkout(
            before, spark.read.parquet(str(tmp_path / "packed")), scratch
        )
        assert {row["path"]: row["content"] for row in changed_df.collect()} == edits
        assert (
            max(get_plan_metrics(changed_df, "Scan parquet", "numOutputRows"))
            < before.read(CVE).count() / 3
        )


def test_prefix_filter_falls_back_to_ancestors_when_many_folders_change(spark):
    changed_folders = [f"cves/2024/{number}xxx/" for number in range(100)] + ["review/"]
    paths_df = create_df(
        spark,
        "path string",
        [("cves/2024/7xxx/a",), ("review/a",), ("cves/2023/7xxx/a",), ("a",)],
    )

    def count_matching_paths(folders: list[str]) -> int:
        folders = create_df(spark, "folder string", zip(folders))
        max_depth = folders.agg(F.max(digest_tree.folder_depth())).first()[0]
        return paths_df.filter(
            digest_tree.build_path_prefix_filter(folders, max_depth)
        ).count()

    assert (
        count_matching_paths(changed_folders),
        count_matching_paths([*changed_folders, ""]),
    ) == (2, 4)
