"""Zip two array columns by position, either within each row or across an entire ordered table."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from patchmine.sources.scratch import Scratch

BLOCK_SIZE = 16_384


def zip_within_rows(
    df: DataFrame, left: str, right: str, *passthrough_cols: str
) -> DataFrame:
    """Zip two arrays into one row per ``position``, up to the shorter length. Elements keep their array's name."""
    min_length = least(array_size(left), array_size(right))
    pairs = arrays_zip(
        F.slice(left, 1, min_length).alias(left),
        F.slice(right, 1, min_length).alias(right),
    )
    exploded = df.select(*passthrough_cols, posexplode(pairs).alias("position", "pair"))
    return exploded.select(*passthrough_cols, "position", "pair.*")


def zip_across_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    block_size: int = BLOCK_SIZE,
    **arrays: Column,
) -> DataFrame:
    """Concatenate each of two named integer arrays across all rows, sorted by ``order_cols``, and zip the results.

    No task holds a full sequence. Each range partition concatenates its rows into chunks, whose global offset is
    their local offset plus the total length of the preceding partitions. The chunks are then split at multiples
    of ``block_size`` and grouped by block, so the shuffle moves array slices rather than individual elements.
    """
    left, right = arrays
    ordered = (
        df.repartitionByRange(*order_cols)
        .withColumns(arrays)
        .sortWithinPartitions(*order_cols)
    )
    concatenated = ordered.select(left, right).mapInArrow(
        _concat_batch_arrays, "side string, offset long, items array<int>"
    )
    # Range boundaries are sampled. Materialize the chunks so the next two passes see the same boundaries.
    chunks = Scratch(df.sparkSession).stage(
        concatenated.withColumns(
            {"range_id": spark_partition_id(), "length": array_size("items")}
        )
    )

    def concat_slices(side: str) -> Column:
        slices = collect_list(when(col("side") == side, struct("offset", "items")))
        return flatten(sort_array(slices)["items"]).alias(side)

    blocks = _split_into_blocks(_with_global_offsets(chunks), block_size).groupBy(
        "block"
    )
    return zip_within_rows(
        blocks.agg(concat_slices(left), concat_slices(right)), left, right
    ).drop("position")


def _concat_batch_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one flattened chunk per batch and side, with its offset among that side's elements in the partition."""
    offsets: dict[str, int] = {}
    for batch in batches:
        for side in batch.schema.names:
            items = batch[side].flatten()
            offset = offsets.get(side, 0)
            if len(items):
                chunk = pa.ListArray.from_arrays([0, len(items)], items)
                yield pa.record_batch(
                    {"side": [side], "offset": [offset], "items": chunk}
                )
                offsets[side] = offset + len(items)


def _with_global_offsets(chunks: DataFrame) -> DataFrame:
    # One row per side and shuffle partition, which bounds the size of both the window and the broadcast.
    totals = chunks.groupBy("side", "range_id").agg(F.sum("length").alias("total"))
    preceding_total = F.sum("total").over(
        Window.partitionBy("side").orderBy("range_id")
    ) - col("total")
    base_offsets = broadcast(
        totals.select("side", "range_id", preceding_total.alias("base"))
    )
    return chunks.join(base_offsets, ["side", "range_id"]).withColumn(
        "offset", col("base") + col("offset")
    )


def _split_into_blocks(chunks: DataFrame, block_size: int) -> DataFrame:
    """Split each chunk into one row per ``block`` it overlaps, with the ``offset`` and ``items`` of that slice."""
    offset, block = col("offset"), col("block")
    end = offset + col("length")
    block_starts = sequence(
        offset - offset % block_size, end - 1, lit(block_size).cast("bigint")
    )
    start = greatest(block, offset)
    stop = least(block + block_size, end)
    items = F.slice(
        "items", (start - offset + 1).cast("int"), (stop - start).cast("int")
    )
    exploded = chunks.withColumn("block", explode(block_starts))
    return exploded.select("side", block, start.alias("offset"), items.alias("items"))
