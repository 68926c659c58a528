"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a versioned manifest lists the folders that make up each table. Readers
use the latest manifest, so they see either all of a job's writes or none, and no file is overwritten while it
is being read. A store supports one writer at a time.

Updates are merge-on-read: a merge writes a delta with the changed rows and tombstones for the replaced keys, and reads
drop the superseded rows with a broadcast anti join. Before the tombstones grow too large to broadcast, the deltas are
compacted (``Draft.settle``): files with superseded rows are rewritten, and other base files are kept. A table can be
bucketed by CVE ID range, which co-locates rows that change together in few files and lets key lookups prune buckets.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, substring_index
from pyspark.sql.types import StructType

from patchmine.functions.identifiers import id_range
from patchmine.operators.frames import quoted
from patchmine.schemas import CORE_TABLES, LOOKUP_COLUMNS, Collection
from patchmine.sources.filesystem import FileSystem
from patchmine.sources.key_filters import KeyFilter, build_in_filter
from patchmine.sources.scratch import write_with_metrics
from patchmine.sources.tables import repartition_for_write

logger = logging.getLogger(__name__)

# Paths, IDs and URLs take about 100 bytes each, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 250_000

MAX_FOLDERS = 32

_PART = "_part"
_REPLACES = "_replaces"
_BUCKET = "_bucket"
_FILE = "_stored_file"


@dataclass(frozen=True)
class TableEntry:
    """Manifest metadata for one table. Row counts include rows superseded by pending merges.

    The first ``settled`` entries of ``folders`` are the partitioned and bucketed base folders. Excluding
    ``retired_files``, they hold the table as of its last compaction. The rest are unpartitioned delta folders with the
    rows and tombstones of pending merges. Data files may still contain the ``dropped_columns`` (listed in lowercase).
    """

    schema: dict
    folders: list[str] = field(default_factory=list)
    rows_written: int = 0
    merge_key: list[str] = field(default_factory=list)
    merges: int = 0
    replaced_keys: int = 0
    folder_rows: dict[str, int] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    bucket_by: str | None = None
    settled: int = 1
    retired_files: list[str] = field(default_factory=list)
    dropped_columns: list[str] = field(default_factory=list)

    @property
    def levels(self) -> list[str]:
        """The partition columns of a base folder, including the bucket column if the table is bucketed."""
        return [*self.partition_by, _BUCKET] if self.bucket_by else self.partition_by

    @property
    def pending(self) -> list[str]:
        return self.folders[self.settled :]

    def stored_schema(self) -> StructType:
        """Return the physical schema: the table columns, the merge sequence number and the tombstone flag."""
        return (
            StructType.fromJson(self.schema)
            .add(_PART, "integer")
            .add(_REPLACES, "boolean")
        )


class Store:
    """A folder of tables with their version history."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)

    def versions(self, last: int | None = None) -> list[int]:
        """Return the published versions in ascending order, optionally limited to the ``last`` most recent."""
        return [
            int(name.removesuffix(".json"))
            for name in self.files.names(f"{self.root}/_manifests", last)
        ]

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return the snapshot at ``version``, by default the latest. Version 0 is the empty store."""
        if version is None:
            version = max(self.versions(last=1), default=0)
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(self, version, *self.load_manifest(self.manifest_path(version)))

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the latest version of a table, optionally selecting only ``columns``."""
        df = self.snapshot().read(name)
        return df.select(*columns) if columns else df

    def draft(self) -> "Draft":
        """Start a draft of the next version from the latest snapshot."""
        return self.snapshot().next_draft()

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the table folders that no retained version references, for a retention job to delete."""
        snapshots = [
            self.snapshot(version)
            for version in self.versions(last=max(keep_versions, 1))
        ]
        referenced = {
            folder
            for snapshot in snapshots
            for entry in snapshot.tables.values()
            for folder in entry.folders
        }
        latest_version = snapshots[-1].version if snapshots else 0
        return [
            f"{self.root}/{table}/{name}"
            for table in self.files.names(self.root)
            for name in self.files.names(f"{self.root}/{table}")
            if name[:10].isdigit()
            and int(name[:10]) <= latest_version
            and f"{table}/{name}" not in referenced
        ]

    def unused_files(self, keep_versions: int = 2) -> list[str]:
        """List the files in referenced folders that no retained version reads, for a retention job to delete."""
        snapshots = [
            self.snapshot(version)
            for version in self.versions(last=max(keep_versions, 1))
        ]
        entries = [
            entry for snapshot in snapshots for entry in snapshot.tables.values()
        ]
        unused = {file for entry in entries for file in entry.retired_files}
        for entry in entries:
            unused -= {
                file
                for file in unused.difference(entry.retired_files)
                if _get_data_folder(file) in entry.folders
            }
        return [f"{self.root}/{unquote(file)}" for file in sorted(unused)]

    def load_manifest(self, path: str) -> tuple[dict[str, TableEntry], dict]:
        manifest = json.loads(self.files.read_text(path))
        return {
            name: TableEntry(**entry) for name, entry in manifest["tables"].items()
        }, manifest["report"]


@dataclass
class Snapshot:
    """One version of a store. ``report`` holds the metrics recorded by the job that published it."""

    store: Store
    version: int
    tables: dict[str, TableEntry]
    report: dict

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return the Parquet folders of a table, oldest first."""
        if name not in self:
            raise LookupError(
                f"no table {name!r} in version {self.version} of {self.store.root}"
            )
        return [f"{self.store.root}/{folder}" for folder in self.tables[name].folders]

    def next_draft(self, fresh: bool = False, run_id: str | None = None) -> "Draft":
        """Start a draft of the next version with this snapshot's tables, or with no tables if ``fresh``.

        If an unpublished draft saved its progress under the same ``run_id``, resume from that checkpoint.
        """
        store, version = self.store, self.version + 1
        progress_path = (
            f"{store.root}/_drafts/{version:010d}-{run_id}.json" if run_id else None
        )
        if progress_path and store.files.exists(progress_path):
            return Draft(
                store,
                version,
                *store.load_manifest(progress_path),
                progress_path,
                resumed=True,
            )
        return Draft(
            store, version, {} if fresh else dict(self.tables), {}, progress_path
        )

    def shapes(self, *names: str) -> dict[str, dict[str, int]]:
        """Return the ``rows`` and ``columns`` counts per table. Only tables with tombstones need a scan."""

        def get_shape(name: str) -> dict[str, int]:
            entry = self.tables[name]
            row_count = (
                self.read(name).count() if entry.replaced_keys else entry.rows_written
            )
            return {"rows": row_count, "columns": len(entry.schema["fields"])}

        return {name: get_shape(name) for name in names}

    def dropped_among(self, name: str, columns: Sequence[str]) -> list[str]:
        """Return the ``columns`` that were dropped from a table. Merging them would expose their old values again."""
        dropped_columns = set(self.tables[name].dropped_columns)
        return [column for column in columns if column.lower() in dropped_columns]

    def collection(self) -> Collection:
        return Collection(*[self.read(name) for name in CORE_TABLES])

    def read(self, name: str) -> DataFrame:
        """Read a table, excluding rows superseded by later merges. Raises ``LookupError`` if it does not exist."""
        return self._read(name, id_ranges=None)

    def search(self, name: str, keys: KeyFilter) -> DataFrame:
        """Return the rows that may match ``keys``, pruning buckets if the table is bucketed by the key column."""
        can_prune_buckets = name in self and self.tables[name].bucket_by == keys.column
        return self._read(name, keys.id_ranges if can_prune_buckets else None).filter(
            keys.condition()
        )

    def _read(self, name: str, id_ranges: Sequence[int] | None) -> DataFrame:
        spark = self.store.spark
        folders = self.folders(name)
        entry = self.tables[name]
        schema = StructType.fromJson(entry.schema)
        if not folders:
            return _create_empty_df(spark, schema)
        if not (entry.replaced_keys or entry.levels or entry.retired_files):
            return spark.read.schema(schema).parquet(*folders)
        df = self._without_replaced(entry, self._scan(entry, entry.folders, id_ranges))
        return (
            df.select(*map(quoted, schema.names))
            if entry.levels
            else df.drop(_PART, _REPLACES, _FILE)
        )

    def _scan(
        self,
        entry: TableEntry,
        folders: list[str],
        id_ranges: Sequence[int] | None = None,
    ) -> DataFrame:
        """Scan table folders, including superseded rows, and add each row's file path relative to the store root."""
        spark, root = self.store.spark, self.store.root

        def read_folders(
            schema: StructType, paths: list[str], partition_depth: int
        ) -> DataFrame:
            file_path = substring_index(
                "_metadata.file_path", "/", -partition_depth - 3
            )
            return (
                spark.read.schema(schema)
                .parquet(*(f"{root}/{folder}" for folder in paths))
                .withColumn(_FILE, file_path)
            )

        partitioned = [
            folder for folder in folders if entry.levels and folder not in entry.pending
        ]
        scans = [
            read_folders(
                entry.stored_schema().add(_BUCKET, "integer"),
                [folder],
                len(entry.levels),
            )
            for folder in partitioned
        ]
        bucket_filter = (
            lit(True) if id_ranges is None else build_in_filter(_BUCKET, id_ranges)
        )
        scans = [scan.filter(bucket_filter).drop(_BUCKET) for scan in scans]
        if unpartitioned := [folder for folder in folders if folder not in partitioned]:
            scans.append(read_folders(entry.stored_schema(), unpartitioned, 0))
        df = reduce(DataFrame.unionByName, scans).filter(f"{_REPLACES} IS NULL")
        return (
            df.filter(~build_in_filter(_FILE, entry.retired_files))
            if entry.retired_files
            else df
        )

    def _without_replaced(self, entry: TableEntry, rows: DataFrame) -> DataFrame:
        return (
            self._join_replaced(entry, rows, "left_anti")
            if entry.replaced_keys
            else rows
        )

    def _join_replaced(self, entry: TableEntry, rows: DataFrame, how: str) -> DataFrame:
        """Join rows to the tombstones of later merges on the merge key."""
        delta_paths = [f"{self.store.root}/{folder}" for folder in entry.pending]
        tombstones_df = (
            self.store.spark.read.schema(entry.stored_schema())
            .parquet(*delta_paths)
            .filter(_REPLACES)
        )
        keys_df = tombstones_df.selectExpr(
            *[f"`{column}` AS `newer_{column}`" for column in (*entry.merge_key, _PART)]
        )
        key_condition = " AND ".join(
            f"`{column}` = `newer_{column}`" for column in entry.merge_key
        )
        # The limit is exceeded only during the compaction that follows a large merge.
        if entry.replaced_keys <= MAX_BROADCAST_KEYS:
            keys_df = broadcast(keys_df)
        return rows.join(
            keys_df,
            expr(f"{key_condition} AND coalesce({_PART}, 0) < newer_{_PART}"),
            how,
        )


@dataclass
class Draft(Snapshot):
    """The uncommitted next version of a store. It reads its own writes, which others see only after ``publish``.

    Different tables may be written from different threads. Each write returns the number of rows added.
    """

    progress_path: str | None = None
    resumed: bool = False

    def declare(
        self, name: str, schema: StructType, bucket_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(
            name, TableEntry(schema.jsonValue(), bucket_by=bucket_by)
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> int:
        """Overwrite the table with ``rows`` and set the layout that later merges preserve.

        The table is partitioned by the ``partition_by`` columns, and each partition is bucketed by ranges of the
        CVE IDs or record paths in the ``bucket_by`` column.
        """
        entry = TableEntry(
            rows.schema.jsonValue(),
            partition_by=list(partition_by),
            bucket_by=bucket_by,
        )
        folder_rows = self._write_laid_out(name, entry, rows)
        row_count = sum(folder_rows.values())
        self.tables[name] = replace(
            entry,
            folders=list(folder_rows),
            rows_written=row_count,
            folder_rows=folder_rows,
        )
        return row_count

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to a table, creating it if needed."""
        return self.merge(name, rows, replaced_keys=None)

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows that match ``keys``, which must be distinct. Only tombstones are written."""
        if self.folders(name):
            self.merge(name, _create_empty_df(self.store.spark, keys.schema), keys)

    def keep_columns(self, name: str, columns: Sequence[str]) -> None:
        """Drop all but ``columns`` and the table's keys, in metadata only. Re-adding a column requires ``replace``."""
        entry = self.tables[name]
        retained = {*columns, *entry.merge_key, *entry.partition_by, entry.bucket_by}
        schema = entry.schema
        dropped = [
            column["name"].lower()
            for column in schema["fields"]
            if column["name"] not in retained
        ]
        pruned_schema = schema | {
            "fields": [
                column for column in schema["fields"] if column["name"] in retained
            ]
        }
        self.tables[name] = replace(
            entry,
            schema=pruned_schema,
            dropped_columns=[*entry.dropped_columns, *dropped],
        )

    def merge(self, name: str, rows: DataFrame, replaced_keys: DataFrame | None) -> int:
        """Upsert by deleting the stored rows that match ``replaced_keys`` and then inserting ``rows``.

        ``replaced_keys`` must be distinct. New columns in ``rows`` are added to the schema and are null in older rows.
        """
        entry = self.tables.get(name)
        if entry is None:
            return self.replace(name, rows)
        if not entry.folders:
            return self.replace(name, rows, entry.partition_by, entry.bucket_by)
        if dropped := self.dropped_among(name, rows.columns):
            raise ValueError(
                f"columns {dropped} were dropped from {name}; replace the table to bring them back"
            )
        schema = _merge_schemas(StructType.fromJson(entry.schema), rows.schema)
        merge_key = entry.merge_key if replaced_keys is None else replaced_keys.columns
        if entry.replaced_keys and merge_key != entry.merge_key:
            self.settle(name)
            return self.merge(name, rows, replaced_keys)

        delta_df = rows.withColumn(_REPLACES, lit(None).cast("boolean"))
        if replaced_keys is not None:
            tombstones_df = replaced_keys.withColumn(_REPLACES, lit(True))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        merge_seq = max(entry.merges + 1, len(entry.folders))
        folder, metrics = self._write(
            name, delta_df.withColumn(_PART, lit(merge_seq)), keys=F.count(_REPLACES)
        )
        added_count = metrics["rows"] - metrics["keys"]
        if metrics["rows"]:
            self.tables[name] = entry = replace(
                entry,
                schema=schema.jsonValue(),
                folders=[*entry.folders, folder],
                rows_written=entry.rows_written + added_count,
                merge_key=merge_key,
                merges=merge_seq,
                replaced_keys=entry.replaced_keys + metrics["keys"],
                folder_rows={**entry.folder_rows, folder: metrics["rows"]},
            )
        unpartitioned_count = (
            sum(entry.folder_rows[folder] for folder in entry.pending)
            if entry.levels
            else 0
        )
        if (
            max(entry.replaced_keys, unpartitioned_count - entry.replaced_keys)
            > MAX_BROADCAST_KEYS
        ):
            self.settle(name)
        elif len(entry.pending) >= MAX_FOLDERS:
            self._fold_newest_folders(name)
        return added_count

    def settle(self, name: str) -> None:
        """Compact a table's deltas into its base layout. ``merge`` triggers this automatically when needed.

        A scan of the key columns finds the files with superseded rows. Their live rows are rewritten to a new folder
        together with the delta rows, and the files are retired. Folders with no live files are removed from the
        manifest. If too many base folders remain, the newest ones are compacted as well.
        """
        entry = self.tables[name]
        if not entry.pending:
            return
        base_folders = entry.folders[: entry.settled]
        stale_files, retained_counts = self._outdated_files(entry), {
            folder: entry.folder_rows.get(folder, 0) for folder in base_folders
        }
        for file, count in stale_files.items():
            retained_counts[_get_data_folder(file)] -= count
        retained_counts = {
            folder: count for folder, count in retained_counts.items() if count > 0
        }
        if len(retained_counts) >= MAX_FOLDERS:
            retained_counts = dict(
                list(retained_counts.items())[
                    : _find_compaction_start(list(retained_counts.values()))
                ]
            )

        rewrite_dfs = [
            self._scan(
                entry,
                [folder for folder in entry.folders if folder not in retained_counts],
            )
        ]
        if files_to_retire := [
            file for file in stale_files if _get_data_folder(file) in retained_counts
        ]:
            rewrite_dfs.append(
                self._scan(
                    entry, sorted(set(map(_get_data_folder, files_to_retire)))
                ).filter(build_in_filter(_FILE, files_to_retire))
            )
        live_df = self._without_replaced(
            entry, reduce(DataFrame.unionByName, rewrite_dfs)
        ).drop(_PART, _REPLACES, _FILE)
        folder_rows = retained_counts | self._write_laid_out(name, entry, live_df)
        self.tables[name] = replace(
            entry,
            folders=list(folder_rows),
            settled=len(folder_rows),
            folder_rows=folder_rows,
            rows_written=sum(folder_rows.values()),
            replaced_keys=0,
            retired_files=[
                file
                for file in (*entry.retired_files, *files_to_retire)
                if _get_data_folder(file) in retained_counts
            ],
        )

    def save_progress(self) -> None:
        """Checkpoint the draft so that a rerun with the same run ID can skip completed writes."""
        if self.progress_path:
            self._save(self.progress_path)

    def publish(self, **report) -> Snapshot:
        """Commit all writes atomically. Raises ``FileExistsError`` if another writer already published this version."""
        self.report.update(report)
        self._save(self.store.manifest_path(self.version))
        logger.info(
            "published version %d of %s: %s", self.version, self.store.root, self.report
        )
        return Snapshot(self.store, self.version, dict(self.tables), self.report)

    def _write(
        self, name: str, df: DataFrame, *partition_by: str, **metrics: Column
    ) -> tuple[str, dict]:
        folder = f"{name}/{self.version:010d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.store.root}/{folder}"
        lookup_columns = LOOKUP_COLUMNS.get(name, ())
        return folder, write_with_metrics(
            df,
            path,
            *partition_by,
            lookup_columns=lookup_columns,
            rows=F.count("*"),
            **metrics,
        )

    def _write_laid_out(
        self, name: str, entry: TableEntry, rows: DataFrame
    ) -> dict[str, int]:
        """Write a base folder and return ``{folder: row_count}``, or an empty dict if no rows were written."""
        if entry.bucket_by:
            rows = repartition_for_write(
                rows.withColumn(_BUCKET, id_range(entry.bucket_by)), entry.levels
            )
        folder, metrics = self._write(name, rows, *entry.levels)
        return {folder: metrics["rows"]} if metrics["rows"] else {}

    def _outdated_files(self, entry: TableEntry) -> dict[str, int]:
        """Return the total row count of each base file that contains a row superseded by a pending merge."""
        if not entry.replaced_keys:
            return {}
        base_df = self._scan(entry, entry.folders[: entry.settled])
        files = (
            self._join_replaced(entry, base_df, "left_semi")
            .select(_FILE)
            .distinct()
            .toArrow()[_FILE]
            .to_pylist()
        )
        return dict(
            base_df.filter(build_in_filter(_FILE, files))
            .groupBy(_FILE)
            .count()
            .collect()
        )

    def _fold_newest_folders(self, name: str) -> None:
        """Compact the newest delta folders into one, preserving their tombstones."""
        entry = self.tables[name]
        row_counts = [entry.folder_rows.get(folder, 0) for folder in entry.folders]
        start = entry.settled + _find_compaction_start(row_counts[entry.settled :])
        deltas_df = self.store.spark.read.schema(entry.stored_schema()).parquet(
            *self.folders(name)[start:]
        )
        folder, metrics = self._write(name, deltas_df)
        folders = [*entry.folders[:start], folder]
        folder_rows = dict(zip(folders, [*row_counts[:start], metrics["rows"]]))
        self.tables[name] = replace(entry, folders=folders, folder_rows=folder_rows)

    def _save(self, path: str) -> None:
        tables = {name: asdict(entry) for name, entry in self.tables.items()}
        self.store.files.create_text(
            path, json.dumps({"report": self.report, "tables": tables})
        )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(
            *[lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )


def _get_data_folder(file: str) -> str:
    return "/".join(file.split("/")[:2])


def _find_compaction_start(row_counts: list[int]) -> int:
    """Return the index of the first folder to compact.

    Starts with the two newest folders and extends backward until the preceding folder is larger than all the
    selected ones combined, which limits write amplification.
    """
    start = len(row_counts) - 2
    while start > 0 and row_counts[start - 1] <= sum(row_counts[start:]):
        start -= 1
    return start


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Raises ``ValueError`` if an existing column changes type."""
    stored_types = {
        column.name.lower(): column.dataType.simpleString() for column in stored
    }
    for column in incoming:
        data_type = column.dataType.simpleString()
        if stored_types.get(column.name.lower(), data_type) != data_type:
            raise ValueError(
                f"column {column.name} is stored as {stored_types[column.name.lower()]}, not {data_type}"
            )
    return StructType(
        [
            *stored,
            *[column for column in incoming if column.name.lower() not in stored_types],
        ]
    )


def save_table(
    store: Store, name: str, rows: DataFrame, incremental: bool = False
) -> int:
    """Append to an existing table if ``incremental``, otherwise overwrite or create it. Returns the rows written.

    No version is published if ``rows`` is empty.
    """
    draft = store.draft()
    row_count = (
        draft.append(name, rows)
        if incremental and name in draft
        else draft.replace(name, rows)
    )
    if row_count:
        draft.publish(table=name, rows=row_count)
    return row_count
