"""An LSM-style index of line hashes, stored as levels of sorted runs. Uses only built-in Spark functions.

A run is a Parquet table bucketed and sorted by hash, so a sort-merge join can read it without a shuffle. Each batch
adds one run to the lowest level, and a full level is compacted into a single run on the next level. Each batch is
therefore joined with a logarithmic number of runs, and each hash is rewritten a logarithmic number of times.

An index can be persisted and reopened by a later job. A numbered manifest lists the runs of each version, so a job
that fails partway leaves the last version intact, and saving writes only the new runs.
"""

import json
import uuid
from functools import reduce
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, struct, zeroifnull

from patchmine.sources.filesystem import FileSystem
from patchmine.sources.scratch import Scratch

# The two halves of a 128-bit line hash. At a trillion lines, a 64-bit hash would produce thousands of collisions.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


class LineIndex:
    """Tracks each line's document count and its owner: the largest ``doc_id`` containing it in its first batch.

    Runs are kept in the shared checkpoint directory and the session catalog until the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession, runs_per_level: int = 3):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self._spark = spark
        self._runs_per_level = runs_per_level
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        self._buckets = min(int(spark.conf.get(key)) for key in conf_keys)
        self._scratch = Scratch(spark)
        self.levels: list[list[str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self._forget(self._runs())
        self._scratch.__exit__(*error)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows whose hash is not in the index."""
        runs = (self._spark.table(run).hint("merge") for run in self._runs())
        return reduce(
            lambda acc, run: acc.join(run, LINE_HASH_COLUMNS, "left_anti"), runs, lines
        )

    def add(self, occurrences: DataFrame) -> None:
        """Add a batch of ``doc_id`` and line hashes. All lines of a document must be in the same batch."""
        lines = occurrences.groupBy(LINE_HASH_COLUMNS).agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("owner")
        )
        # Align partitions with buckets; otherwise every task would write a file to every bucket.
        if self._buckets != int(self._spark.conf.get("spark.sql.shuffle.partitions")):
            lines = lines.repartition(self._buckets, *LINE_HASH_COLUMNS)
        staging_table = self._write(lines)
        try:
            lines = self._spark.table(staging_table)
            owners = self.unseen(lines.drop("documents")).hint("merge")
            self._place(
                self._write(
                    lines.drop("owner").join(owners, LINE_HASH_COLUMNS, "left")
                ),
                level=0,
            )
        finally:
            self._forget([staging_table])

    def lines(self) -> DataFrame:
        """Return each hash with its ``documents`` count and ``owner``. At least one batch must have been added."""
        return self._merged(self._runs())

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[str]) -> DataFrame:
        # Avoid aggregating over a union: Spark 4.1 can drop the shuffle while also disabling the bucketed scan.
        def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = newer.join(
                older.select(*LINE_HASH_COLUMNS, struct("*").alias("older")),
                LINE_HASH_COLUMNS,
                "full",
            )
            doc_count = zeroifnull("documents") + zeroifnull("older.documents")
            return joined.withColumns(
                {"documents": doc_count, "owner": coalesce("older.owner", "owner")}
            ).drop("older")

        return reduce(merge, map(self._spark.table, runs))

    def _place(self, run: str, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(run)
        if len(runs) == self._runs_per_level:
            self._place(self._write(self._merged(runs)), level + 1)
            self._forget(runs)
            runs.clear()

    def _write(self, entries: DataFrame, path: str | None = None) -> str:
        run = _new_run_name()
        writer = entries.write.bucketBy(self._buckets, LINE_HASH_COLUMNS).sortBy(
            LINE_HASH_COLUMNS
        )
        writer.saveAsTable(run, format="parquet", path=path or self._scratch.new_path())
        return run

    def _forget(self, runs: list[str]) -> None:
        for run in runs:
            self._spark.sql(f"DROP TABLE IF EXISTS {run}")


class PersistentLineIndex(LineIndex):
    """A new or existing line index stored in ``folder``, opened for the corpus increment named ``delivery``.

    If that increment was already saved, the index is loaded at the version it committed and ``is_saved`` is true, so
    a rerun does not double count. All increments must use the same minimum line length, ``min_length``. A folder
    supports one writer at a time, and nothing in it is ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delivery: str,
        min_length: int,
        runs_per_level: int = 3,
    ):
        super().__init__(spark, runs_per_level)
        self._files = FileSystem(spark, folder)
        self._folder = unquote(self._files.qualified(folder))
        self._manifest = self._load(
            len(self._files.names(f"{self._folder}/_manifests")), min_length
        )
        self._delivery, self.is_saved = (
            delivery,
            delivery in self._manifest["deliveries"],
        )
        if self.is_saved:
            self._manifest = self._load(
                self._manifest["deliveries"].index(delivery) + 1, min_length
            )
        self._buckets = self._manifest["buckets"]
        self._saved_as: dict[str, str] = {}
        self.levels = [
            [self._declare(name) for name in level]
            for level in self._manifest["levels"]
        ]

    def save(self) -> None:
        """Commit the added batches as this increment. Raises ``FileExistsError`` if another writer committed first."""
        levels = [
            [self._saved_as.get(run) or self._copy(run) for run in level]
            for level in self.levels
        ]
        increments = [*self._manifest["deliveries"], self._delivery]
        manifest = {**self._manifest, "deliveries": increments, "levels": levels}
        self._files.create_text(
            self._manifest_path(len(increments)), json.dumps(manifest)
        )
        self.is_saved = True

    def _manifest_path(self, version: int) -> str:
        return f"{self._folder}/_manifests/{version:010d}.json"

    def _load(self, version: int, min_length: int) -> dict:
        if version == 0:
            return {
                "buckets": self._buckets,
                "min_length": min_length,
                "deliveries": [],
                "levels": [],
            }
        manifest = json.loads(self._files.read_text(self._manifest_path(version)))
        if manifest["min_length"] != min_length:
            raise ValueError(
                f"the index holds lines of at least {manifest['min_length']} characters, not {min_length}"
            )
        return manifest

    def _declare(self, name: str) -> str:
        """Register a saved run in the catalog with its bucketing and sort order, which the files do not record."""
        run = _new_run_name()
        hash_columns = ", ".join(LINE_HASH_COLUMNS)
        schema = ", ".join(
            f"{column} long" for column in [*LINE_HASH_COLUMNS, "documents", "owner"]
        )
        bucket_spec = f"CLUSTERED BY ({hash_columns}) SORTED BY ({hash_columns}) INTO {self._buckets:d} BUCKETS"
        statement = (
            f"CREATE TABLE {run} ({schema}) USING parquet {bucket_spec} LOCATION :path"
        )
        self._spark.sql(statement, {"path": f"{self._folder}/{name}"})
        self._saved_as[run] = name
        return run

    def _copy(self, run: str) -> str:
        self._forget([self._write(self._spark.table(run), f"{self._folder}/{run}")])
        return run


def _new_run_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"
