"""SparkSession factory with default settings tuned for the jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row can contain an entire diff, so the default of 4096 rows per batch can exhaust executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_session(app_name: str = "patchmine") -> SparkSession:
    """Return the active session unchanged, or create one with defaults for settings the cluster leaves unset."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submit_conf = SparkConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark
