"""Temporary, application-scoped stores for queries that write tables."""

from pyspark.sql import DataFrame, SparkSession

from patchmine.sources.scratch import create_work_folder
from patchmine.sources.store import Store, save_table


def create_temp_store(spark: SparkSession) -> Store:
    return Store(spark, create_work_folder(spark, "store"))


def save_and_reload(name: str, df: DataFrame) -> DataFrame:
    """Save ``df`` as a table in a new temporary store and read it back."""
    store = create_temp_store(df.sparkSession)
    return store.read(name) if save_table(store, name, df) else df.limit(0)
