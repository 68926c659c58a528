"""Helpers for streaming batches of Parquet files from a landing folder."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patchmine.sources.filesystem import FileSystem


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` and its subfolders as a stream with the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and records its progress in ``checkpoint``.

    The query triggers every ``interval``, such as ``"5 minutes"``. Without one, it processes all available data
    and stops. The last batch is replayed after a crash, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(**trigger)
        .foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
        .start()
    )


def replay_as_stream(
    recorded_df: DataFrame, order_by: Column, folder: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Backfill a recorded table through a streaming job, in batches of roughly equal size.

    Batches land in ascending order of the numeric ``order_by`` column. The stream is yielded after each batch
    lands, so that the caller can run its job on all available data.
    """
    spark = recorded_df.sparkSession
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    boundaries = (
        recorded_df.agg(percentile_approx(order_by, quantiles)).first()[0] or []
    )
    batch_index = sum(
        ((order_by > boundary).cast("int") for boundary in boundaries[:-1]), lit(0)
    )
    staging_folder = f"{folder}/waiting"
    landing_folder = f"{folder}/landing"
    recorded_df.withColumn("delivery", batch_index).write.partitionBy(
        "delivery"
    ).parquet(staging_folder)

    file_system = FileSystem(spark, folder)
    file_system.make_folder(landing_folder)
    for index in range(num_batches):
        if file_system.exists(f"{staging_folder}/delivery={index}"):
            file_system.move(
                f"{staging_folder}/delivery={index}", f"{landing_folder}/{index}"
            )
            yield read_feed(spark, landing_folder, recorded_df.schema)
