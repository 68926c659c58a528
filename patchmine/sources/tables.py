"""Parquet input tables, read with their declared schemas."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from patchmine.schemas import INPUT_SCHEMAS, Collection
from patchmine.sources.filesystem import FileSystem

STORED_INPUTS = ("stored_cve", "stored_repository", "stored_patches", "stored_hunks")

_FEW_FILES = 16
_MAX_FILES_TO_NAME = 5_000
_MIN_BYTES_PER_TASK = 2 << 20
_MAX_BYTES_PER_TASK = 32 << 20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table and repartition it if needed, for callers whose per-row processing costs far more than the read."""
    return repartition_if_needed(load_table(spark, data_dir, name))


def load_collection(
    spark: SparkSession, data_dir: str, declared: bool = True
) -> Collection:
    """Load the four tables of a previous collection, using either the declared schemas or those of the files."""
    if declared:
        return Collection(
            *[load_table(spark, data_dir, name) for name in STORED_INPUTS]
        )
    return Collection(
        *[spark.read.parquet(f"{data_dir}/{name}.parquet") for name in STORED_INPUTS]
    )


def repartition_if_needed(table: DataFrame) -> DataFrame:
    """Repartition a Parquet scan only if its layout would leave most cores idle.

    A row group cannot be split across tasks. Tables with many files or row groups are returned unchanged,
    so large inputs never incur this shuffle.
    """
    spark = table.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = _get_input_files(table)
    if not 0 < len(files) <= _FEW_FILES:
        return table
    file_system = FileSystem(spark, files[0])
    row_group_sizes = [
        size for file in files for size in file_system.row_group_sizes(file)
    ]
    num_partitions = min(num_cores, sum(row_group_sizes) // _MIN_BYTES_PER_TASK)
    return (
        table.repartition(num_partitions)
        if 2 * len(row_group_sizes) < num_partitions
        else table
    )


def repartition_for_write(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Shuffle rows for a write partitioned by ``levels``, so that each output partition gets few files.

    The rebalance hint splits oversized partitions, but it coalesces a small table into a single task, which then
    opens and commits the files sequentially. Small tables are therefore hash-partitioned across the cores instead.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if estimated_bytes > _MAX_BYTES_PER_TASK:
        return rows.hint("rebalance", *levels)
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *levels)


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match the distinct ``keys``, without reading wide columns from non-matching files.

    The key columns are scanned first to prune files. Keys that were written together, such as the commits
    from one fetch, are co-located in a small fraction of the files.
    """

    def join_keys(rows: DataFrame) -> DataFrame:
        # Use an inner join: Catalyst would push a semi join below the projections and shuffle the data they discard.
        return rows.join(keys, keys.columns)

    if len(_get_input_files(table)) <= _FEW_FILES:
        return join_keys(table)
    try:
        file_path = table.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return join_keys(table)
    key_files_df = join_keys(table.select(*keys.columns, file_path.alias("_file")))
    files = [
        row["_file"]
        for row in key_files_df.select("_file").distinct().take(_MAX_FILES_TO_NAME + 1)
    ]
    return join_keys(
        table
        if len(files) > _MAX_FILES_TO_NAME
        else table.filter(file_path.isin(files))
    )


def _get_input_files(table: DataFrame) -> Sequence[str]:
    """Return ``inputFiles`` as a JVM array, since copying a million paths into Python takes minutes."""
    return table._jdf.inputFiles()
