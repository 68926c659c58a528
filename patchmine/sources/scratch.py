"""Staging tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss, and gives the optimizer accurate size
statistics, so that downstream joins broadcast it only when it really is small.
"""

import tempfile
import uuid
from collections.abc import Sequence
from pathlib import Path
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from patchmine.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_BLOOM_FILTER_OPTIONS = {"enabled": "true", "fpp": "0.0001"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    folder = Path(tempfile.gettempdir(), f"patchmine-{uuid.uuid4().hex}").as_uri()
    FileSystem(spark, folder).make_folder(folder, delete_on_exit=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    FileSystem(spark, folder).make_folder(folder, delete_on_exit=True)
    return folder


def write_with_metrics(
    df: DataFrame,
    folder: str,
    *partition_by: str,
    lookup_columns: Sequence[str] = (),
    **metrics: Column,
) -> dict:
    """Write Parquet to a new folder and return the aggregate ``metrics`` observed during the write.

    Bloom filters are written for ``lookup_columns``, so that key lookups can skip whole row groups.
    """
    options = {"parquet.bloom.filter.adaptive.enabled": "true"}
    for column in lookup_columns:
        options |= {
            f"parquet.bloom.filter.{name}#{column}": value
            for name, value in _BLOOM_FILTER_OPTIONS.items()
        }
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    observed_df.write.options(**options).parquet(
        folder, partitionBy=list(partition_by) or None
    )
    return observation.get


class Scratch:
    """A temporary folder for staging tables.

    When used as a context manager, the folder is deleted on exit. Otherwise it is kept until the application
    ends, so that lazily evaluated results can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_work_folder(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        FileSystem(self._spark, self._folder).delete_early(self._folder)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and return a DataFrame that reads it back."""
        return self.stage_and_count(df)[0]

    def stage_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``stage``, but also return the row count observed during the write."""
        staged_df, metric_values = self.stage_and_measure(df, rows=count("*"))
        return staged_df, metric_values["rows"]

    def stage_and_measure(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``stage``, but also return the aggregate ``metrics`` observed during the write."""
        folder = self.new_path()
        metric_values = write_with_metrics(df, folder, **metrics)
        return self._spark.read.schema(df.schema).parquet(folder), metric_values

    def new_path(self) -> str:
        """Return a unique path in this folder."""
        return f"{self._folder}/{uuid.uuid4().hex}"
