"""Distributed reader for a record tree checkout: a deeply nested directory of many small JSON files.

Spark's file sources collect the full listing in one process and silently skip empty files and names that
start with ``_`` or ``.``. Here the listing is itself a DataFrame, built breadth-first on the executors.
"""

import errno
import os
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
)

from patchmine.operators.frames import with_pushdown_barrier
from patchmine.sources.filesystem import FileSystem
from patchmine.sources.scratch import Scratch

# A checkout is either a DataFrame with ``path`` and ``content`` columns, or the path of its root directory.
Checkout = DataFrame | str

_DIR_ENTRY_SCHEMA = "path string, is_folder boolean"
_ENTRIES_PER_BATCH = 10_000
_FILES_PER_BATCH = 256


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop URI."""
    file_system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return file_system, path.rstrip("/")


def list_json_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.json`` file, relative to ``root``.

    Wherever the tree branches, the subdirectories are repartitioned across the executors. Each level is materialized,
    so reusing the result does not repeat the listing. Symlinks to directories are not followed.
    """
    uri = _resolve_checkout_uri(spark, root)
    scratch = Scratch(spark)
    frontier = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    dir_count = 1
    files_by_level = []
    while dir_count:
        partitioned_dirs = frontier.repartition(
            min(dir_count, spark.sparkContext.defaultParallelism), "path"
        )
        entries = partitioned_dirs.mapInArrow(
            partial(_list_folders, uri), _DIR_ENTRY_SCHEMA
        )
        entries, metrics = scratch.stage_and_measure(
            entries, folders=count_if("is_folder")
        )
        files_by_level.append(entries.filter("NOT is_folder").select("path"))
        frontier = entries.filter("is_folder").select("path")
        dir_count = metrics["folders"]
    return reduce(DataFrame.union, files_by_level)


def read_json_tree(
    spark: SparkSession, root: str, partitions: int | None = None
) -> DataFrame:
    """Return ``path``, ``content`` and ``n_bytes`` for every ``.json`` file under ``root``, including empty files."""
    return read_files(root, list_json_files(spark, root), partitions)


def load_checkout_files(spark: SparkSession, checkout: Checkout) -> DataFrame:
    return read_json_tree(spark, checkout) if isinstance(checkout, str) else checkout


def read_files(
    root: str, paths_df: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Add ``content`` and ``n_bytes`` columns for each ``path`` under ``root``, or nulls if the path is not a file.

    Paths must be relative and normalized, as in a listing, which prevents path traversal. An existing but unreadable
    file fails the job, as does a missing ``root``, so that neither is mistaken for a deletion.

    Rows are hash-partitioned by path, so even a directory holding most of the files is read by all executors. The read
    is a column expression, so Spark pushes later filters on the path below it and opens only the matching files.
    """
    spark = paths_df.sparkSession
    uri = _resolve_checkout_uri(spark, root)

    @arrow_udf("binary")
    def file_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_file = partial(_read_file, *resolve_arrow_path(uri))
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                yield pa.array(
                    map(read_file, batch.slice(start, _FILES_PER_BATCH).to_pylist()),
                    pa.binary(),
                )

    partitioned_paths = paths_df.repartition(
        partitions or spark.sparkContext.defaultParallelism, "path"
    )
    return with_pushdown_barrier(partitioned_paths, bytes=file_bytes("path")).select(
        *paths_df.columns,
        make_valid_utf8(col("bytes").cast("string")).alias("content"),
        octet_length("bytes").cast("bigint").alias("n_bytes"),
    )


def convert_json_tree_to_parquet(spark: SparkSession, root: str, output: str) -> None:
    """Write a checkout to a new Parquet table sorted by path, so that scans can skip entire directories."""
    with Scratch(spark) as scratch:
        files = scratch.stage(read_json_tree(spark, root))
        files.repartitionByRange("path").sortWithinPartitions("path").write.parquet(
            output
        )


def _resolve_checkout_uri(spark: SparkSession, root: str) -> str:
    file_system = FileSystem(spark, root)
    if not file_system.is_folder(root):
        raise NotADirectoryError(f"there is no checkout at {root}")
    return file_system.qualified(root)


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each directory. A single subdirectory is traversed in the same task, as there is nothing to parallelize."""
    file_system, root = resolve_arrow_path(uri)

    def walk_dir(directory: str | None) -> Iterator[dict]:
        while directory is not None:
            first_subdir, has_multiple_subdirs = None, False
            for name, is_dir, is_file in _iter_dir_entries(
                file_system, f"{root}/{directory}"
            ):
                path = f"{directory}/{name}" if directory else name
                if is_dir and first_subdir is None:
                    first_subdir = path
                elif is_dir or (is_file and path.endswith(".json")):
                    has_multiple_subdirs |= is_dir
                    yield {"path": path, "is_folder": is_dir}
            if has_multiple_subdirs:
                yield {"path": first_subdir, "is_folder": True}
            directory = None if has_multiple_subdirs else first_subdir

    entries = (
        entry
        for batch in batches
        for directory in batch["path"].to_pylist()
        for entry in walk_dir(directory)
    )
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _iter_dir_entries(
    file_system: fs.FileSystem, directory: str
) -> Iterator[tuple[str, bool, bool]]:
    """Yield ``(name, is_dir, is_file)`` for each entry in a directory.

    Local directories, such as git checkouts, are streamed regardless of size. Other file systems only return full listings.
    """
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(directory) as listing:
            yield from (
                (entry.name, entry.is_dir(follow_symlinks=False), entry.is_file())
                for entry in listing
            )
    else:
        listing = file_system.get_file_info(fs.FileSelector(directory))
        yield from (
            (info.base_name, info.type == fs.FileType.Directory, info.is_file)
            for info in listing
        )


def _read_file(file_system: fs.FileSystem, root: str, path: str | None) -> bytes | None:
    if path is None or "\0" in path or {"", ".", ".."} & set(path.split("/")):
        return None
    try:
        with file_system.open_input_file(f"{root}/{path}") as file:
            return file.read()
    except OSError as error:
        if (
            error.errno != errno.ENAMETOOLONG
            and file_system.get_file_info(f"{root}/{path}").is_file
        ):
            raise
        return None
