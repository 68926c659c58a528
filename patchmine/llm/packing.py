"""Pack document pieces into training sequences with bulk-synchronous best-fit bin packing.

Each step range-sorts the pending pieces together with the gaps (remaining capacity) of the open sequences, by
descending size. In that order every gap before a piece is large enough for it, and the nearest free gap is the best
fit. Assignment therefore reduces to bracket matching, with gaps opening and pieces closing: a running count gives each
row a depth, and a piece takes the preceding gap at the same depth. Pieces competing for the same gap differ in depth by
their rank, so they never conflict. The gaps then shrink, and unmatched pieces carry over to the next step.

No task holds more than one sort range, one depth (two rows per size) or one sequence. Only the counts of runs of equal
rows are collected to the driver: at most two per size plus one per partition, regardless of the number of pieces.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from patchmine.sources.scratch import Scratch

# Values of the role column. A gap sorts before a pending piece of the same size, which is an exact fit.
_GAP, _WAITING, _PLACED = range(3)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row the ``sequence_id`` and ``offset`` at which its ``length`` tokens are placed.

    Sequences are filled contiguously from 0 up to ``capacity``. Ties are broken by a row hash, so the result does not
    depend on partitioning. Duplicate rows are placed separately, and existing ``sequence_id`` and ``offset`` columns
    are replaced. Rows whose length is null or outside 1 to ``capacity`` cannot be placed and get nulls. Every step
    shuffles all columns, so drop the token ids first and let ``assemble_sequences`` join them back.
    """
    scratch = Scratch(pieces.sparkSession)
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("piece"))
    length = col("piece.length").cast("long")
    initial_columns = {
        "role": when(length.between(1, capacity), _WAITING).otherwise(_PLACED),
        "size": length,
        "tie": xxhash64(col("piece").cast("string")),
        "sequence_id": lit(None).cast("long"),
        "offset": lit(None).cast("long"),
    }
    # Materialize first: a range sort reads its input twice, and the pieces are expensive to compute.
    state = scratch.stage(rows.withColumns(initial_columns))
    steps = []
    next_id = 0
    while True:
        steps.append(scratch.stage(_range_partition_and_sort(state)))
        runs = _runs(steps[-1])
        if not (runs["role"] == _WAITING).any():
            break
        new_ids = range(next_id, next_id + _min_additional_sequences(runs, capacity))
        state = _apply_placements(
            *_match_pieces_to_gaps(steps[-1], runs, new_ids, capacity), capacity
        )
        next_id = new_ids.stop
    placed = reduce(DataFrame.unionByName, steps).where(col("role") == _PLACED)
    return placed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ordered ``doc_ids`` and ``offsets`` of its pieces.

    ``pieces`` comes from ``tokenize_into_pieces``, and ``placements`` from packing those pieces without their token
    ids. Document ids may be null or duplicated. Unplaced pieces are dropped, other columns are ignored, and empty input
    produces no rows.
    """
    join_key = struct("doc_id", "text_hash", "piece").alias("identity")
    piece_tokens = pieces.select(join_key, "ids").dropDuplicates(["identity"])
    placed = placements.dropna(subset="sequence_id").select(
        join_key, "doc_id", "sequence_id", "offset"
    )
    joined = placed.join(piece_tokens, "identity")
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    columns = [
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ]
    return joined.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)


def _range_partition_and_sort(state: DataFrame) -> DataFrame:
    """Sort the rows into matching order and add a ``position`` that is consecutive within each ``range_id``."""
    sort_keys = [col("role") == _PLACED, col("size").desc(), "role", "tie"]
    ordered = state.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return ordered.withColumns(
        {"range_id": spark_partition_id(), "position": monotonically_increasing_id()}
    )


def _runs(state: DataFrame) -> pd.DataFrame:
    """Collect the ``first`` position and ``count`` of each run of equal-sized gaps or pending pieces, in sort order."""
    grouped = state.where(col("role") != _PLACED).groupBy("range_id", "role", "size")
    runs = grouped.agg(F.min("position").alias("first"), count("*").alias("count"))
    return runs.toArrow().sort_by("first").to_pandas()


def _min_additional_sequences(runs: pd.DataFrame, capacity: int) -> int:
    """Return a lower bound on the new sequences needed for the larger pieces, by volume and count at each size cutoff.

    Pieces up to half the largest size are deferred, since they would start new sequences instead of filling tight gaps.
    """

    def suffix_sums_by_size(role: int, amounts: pd.Series) -> np.ndarray:
        by_size = amounts[runs["role"] == role].groupby(runs["size"]).sum()
        return (
            by_size.reindex(range(capacity, -1, -1), fill_value=0)
            .cumsum()
            .to_numpy()[::-1]
        )

    gap_counts, piece_counts = (
        suffix_sums_by_size(role, runs["count"]) for role in (_GAP, _WAITING)
    )
    gap_volume, piece_volume = (
        suffix_sums_by_size(role, runs["count"] * runs["size"])
        for role in (_GAP, _WAITING)
    )
    max_size = runs["size"][runs["role"] == _WAITING].max()
    sizes = range(max_size // 2 + 1, max_size + 1)
    volume_bounds = (
        (piece_volume[size] - gap_volume[size]) / capacity for size in sizes
    )
    count_bounds = (
        (piece_counts[size] - gap_counts[size::size].sum()) / (capacity // size)
        for size in sizes
    )
    return math.ceil(max(0, *volume_bounds, *count_bounds))


def _match_pieces_to_gaps(
    state: DataFrame, runs: pd.DataFrame, new_ids: range, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the usable gaps, including new sequences, and the pending pieces with their matched sequence, if any.

    A gap opens one bracket per copy of the largest piece it can hold, so small pieces do not each need their own step.
    """
    spark = state.sparkSession
    sizes = runs["size"][runs["role"] == _WAITING]
    runs = runs[runs["size"] >= sizes.min()]
    brackets = np.where(
        runs["role"] == _GAP, np.maximum(runs["size"] // sizes.max(), 1), -1
    )
    new_brackets = capacity // int(sizes.max())
    depth_after = len(new_ids) * new_brackets + (brackets * runs["count"]).cumsum()
    run_starts = runs.assign(
        brackets=brackets, before=depth_after - brackets * runs["count"]
    )
    lookup = broadcast(
        spark.createDataFrame(pa.Table.from_pandas(run_starts, preserve_index=False))
    )

    depth_before = col("before") + (col("position") - col("first")) * col("brackets")
    existing_rows = state.join(lookup, ["range_id", "role", "size"]).withColumn(
        "height", depth_before
    )
    new_gaps = spark.range(len(new_ids)).select(
        (col("id") + new_ids.start).alias("sequence_id"),
        lit(_GAP).alias("role"),
        lit(capacity).alias("size"),
        (col("id") * new_brackets).alias("height"),
        lit(new_brackets).alias("brackets"),
    )
    gaps = (
        existing_rows.where(col("role") == _GAP)
        .select(new_gaps.columns)
        .union(new_gaps)
    )
    pieces = existing_rows.where(col("role") == _WAITING).select(
        "role", "size", "tie", "piece", col("height").alias("depth")
    )

    # Skip brackets below the minimum running count, since no piece can match them.
    min_depth = (
        greatest(col("height"), lit(int(depth_after[runs["role"] == _WAITING].min())))
        + 1
    )
    max_depth = col("height") + col("brackets")
    depths = explode(sequence(min_depth, max_depth)).alias("depth")
    open_brackets = gaps.where(min_depth <= max_depth).select(
        "sequence_id", "role", "size", depths
    )
    prev_sequence_id = lag("sequence_id").over(
        Window.partitionBy("depth").orderBy(col("size").desc(), "role")
    )
    matched = open_brackets.unionByName(pieces, allowMissingColumns=True).withColumn(
        "sequence_id", prev_sequence_id
    )
    return gaps.select("sequence_id", "role", "size"), matched.where(
        col("role") == _WAITING
    )


def _apply_placements(gaps: DataFrame, pieces: DataFrame, capacity: int) -> DataFrame:
    """Return the next state, with offsets assigned to matched pieces and each gap reduced by their sizes."""
    is_gap = col("role") == _GAP
    is_unmatched = col("sequence_id").isNull()
    # Unmatched pieces all have distinct depths, so salting by depth keeps them out of a single window partition.
    window = Window.partitionBy("sequence_id", "apart").orderBy(
        "role", col("size").desc(), "depth"
    )
    free_space = F.sum(when(is_gap, col("size")).otherwise(-col("size")))
    combined = gaps.unionByName(
        pieces.withColumn("apart", when(is_unmatched, col("depth"))),
        allowMissingColumns=True,
    )
    with_free_space = combined.select(
        "*",
        free_space.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("room_after"),
        free_space.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("room_left"),
    )
    return with_free_space.where(~is_gap | (col("room_left") > 0)).select(
        "piece",
        when(is_gap | is_unmatched, col("role")).otherwise(_PLACED).alias("role"),
        when(is_gap, col("room_left")).otherwise(col("size")).alias("size"),
        coalesce("tie", "sequence_id").alias("tie"),
        "sequence_id",
        when(~is_gap & ~is_unmatched, capacity - col("room_after") - col("size")).alias(
            "offset"
        ),
    )
