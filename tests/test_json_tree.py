import tracemalloc

import pytest
from pyarrow import fs
from pyspark.sql.functions import input_file_name

from patchmine.sources.json_tree import (
    _iter_dir_entries,
    list_json_files,
    read_files,
    read_json_tree,
)
from tests.helpers import create_df, rows


def test_reads_full_content_of_every_json_file(spark, tmp_path):
    root = tmp_path / "my tree é%"
    json_files = {
        "top.json": "{}",
        "a/empty.json": "",
        "a/b/c/d/e/deep.json": "line\r\nbreaks\rand é🙂\n",
        "_drafts/.hidden.json": "﻿not json",
        "a/folder.json/odd name [1]:%20.json": "[]",
    }
    for name, content in {
        **json_files,
        "a/UPPER.JSON": "{}",
        "a/b/copy.json.orig": "{}",
    }.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    expected = sorted(
        (name, content, len(content.encode())) for name, content in json_files.items()
    )
    assert rows(read_json_tree(spark, f"{root}/")) == expected


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert rows(read_json_tree(spark, str(tmp_path))) == []


def test_local_listing_is_streamed_and_matches_generic_filesystem_listing(tmp_path):
    (tmp_path / "tree/folder").mkdir(parents=True)
    for i in range(5_000):
        (tmp_path / f"tree/{i}.json").touch()
    local_fs = fs.LocalFileSystem()
    tracemalloc.start()
    count = sum(1 for _ in _iter_dir_entries(local_fs, f"{tmp_path}/tree"))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 5_001 and peak_bytes < 50_000
    subtree_fs = fs.SubTreeFileSystem(str(tmp_path), local_fs)
    assert sorted(_iter_dir_entries(local_fs, f"{tmp_path}/tree")) == sorted(
        _iter_dir_entries(subtree_fs, "tree")
    )


def test_deeply_nested_tree_is_listed_in_parallel(spark, tmp_path):
    paths = sorted(
        f"{'deep/' * 30}{branch}/only/{i}/x.json" for branch in "ab" for i in range(40)
    )
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).touch()
    (tmp_path / "deep/loop").symlink_to(tmp_path)
    listing_df = list_json_files(spark, str(tmp_path))
    assert [path for (path,) in rows(listing_df)] == paths
    task_output_df = listing_df.sparkSession.read.parquet(
        *listing_df.inputFiles()
    ).filter("NOT is_folder")
    files_per_task = [
        count for _, count in rows(task_output_df.groupBy(input_file_name()).count())
    ]
    assert len(files_per_task) >= min(spark.sparkContext.defaultParallelism, 6)


def test_read_files_returns_null_content_for_missing_or_invalid_paths(spark, tmp_path):
    root = tmp_path / "tree"
    (root / "folder.json").mkdir(parents=True)
    for file in (root / "a.json", tmp_path / "outside.json"):
        file.write_text("{}")
    invalid_paths = [None, "", "b.json", "folder.json", "a.json/b", "a\0", "x" * 300]
    invalid_paths += ["./a.json", "/a.json", "../outside.json"]
    paths_df = create_df(
        spark, "path string", [(path,) for path in ["a.json", *invalid_paths]]
    )
    assert dict(rows(read_files(str(root), paths_df), "path", "content")) == {
        "a.json": "{}",
        **dict.fromkeys(invalid_paths),
    }
    with pytest.raises(NotADirectoryError):
        read_files(str(tmp_path / "unmounted"), paths_df)
