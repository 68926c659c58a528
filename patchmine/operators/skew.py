"""Salted joins for skewed join keys.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle, and it detects skew by
input bytes. It cannot help when one side is aggregated on the join key, as with per-commit totals, or when two modest
inputs produce a large many-to-many output. This module counts keys with a partial aggregation and salts the hot ones.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from patchmine.operators.frames import count_by_source

ROWS_PER_SALT_SETTING = "spark.patchmine.skew.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 10_000

# Minimum salt bucket size, as a fraction of the rows of all large keys. It is too small to cause stragglers on any
# cluster, and it keeps the number of hot keys below its reciprocal, so they are safe to collect and broadcast.
_MIN_HOT_KEY_FRACTION = 1e-5


def hot_keys(frame: DataFrame, key: str) -> dict[str, int]:
    """Return the number of salt buckets for each value of ``key`` that needs more than one."""
    return {
        row[key]: row["pieces"]
        for row in _collect_hot_keys(count_by_source(key, load=frame))
    }


def compute_salt_grids(
    left: DataFrame, right: DataFrame, key: str
) -> dict[str, tuple[int, int]]:
    """Return the left and right salt bucket counts for each key whose join output exceeds one bucket.

    Each side is replicated once per bucket of the other, which is cheapest when both have equally sized buckets.
    """
    key_counts = count_by_source(key, left=left, right=right)
    grids = {}
    for row in _collect_hot_keys(
        key_counts.withColumn("load", expr("greatest(left, 1) * greatest(right, 1)"))
    ):
        ideal_left_salts = round(
            math.sqrt(row["pieces"] * row["left"] / max(row["right"], 1))
        )
        left_salts = max(min(ideal_left_salts, row["pieces"], row["left"]), 1)
        grids[row[key]] = left_salts, math.ceil(row["pieces"] / left_salts)
    return grids


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    hot: Mapping[str, int] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on a string key, salting the hot keys of ``left`` across tasks.

    A hot key's left rows are hashed into salt buckets and its right rows are replicated to each bucket, so the
    result matches an unsalted join. Pass ``hot`` if a cheaper DataFrame than ``left`` has the same keys.
    """
    hot = hot_keys(left, key) if hot is None else hot
    return _join_with_salts(
        left,
        right,
        key,
        how,
        {value: (num_salts, 1) for value, num_salts in hot.items()},
    )


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    grids: Mapping[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """Run an inner join on a string key that may be skewed on either or both sides.

    Both sides of a hot key are hashed into salt buckets, and each pair of buckets is joined in its own grid cell, so
    each pair of rows matches exactly once. Pass ``grids`` if cheaper DataFrames have the same keys.
    """
    return _join_with_salts(
        left,
        right,
        key,
        "inner",
        compute_salt_grids(left, right, key) if grids is None else grids,
    )


def _collect_hot_keys(key_loads: DataFrame) -> list[dict]:
    """Collect the rows whose ``load`` exceeds one salt bucket, with the required bucket count as ``pieces``."""
    rows_per_salt = int(
        key_loads.sparkSession.conf.get(
            ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)
        )
    )
    large_keys = key_loads.dropna().filter(col("load") > rows_per_salt)
    total_load = large_keys.agg(F.sum(col("load").cast("double"))).first()[0]
    if total_load is None:
        return []
    num_salts = ceil(
        col("load") / max(rows_per_salt, total_load * _MIN_HOT_KEY_FRACTION)
    )
    return (
        large_keys.withColumn("pieces", num_salts)
        .filter("pieces > 1")
        .toArrow()
        .to_pylist()
    )


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    grids: Mapping[str, tuple[int, int]],
) -> DataFrame:
    if not grids:
        return left.join(right, key, how)
    lookup = broadcast(
        left.sparkSession.createDataFrame(
            pa.table({key: list(grids), "_grid": list(grids.values())})
        )
    )

    def num_salts(axis: int) -> Column:
        return coalesce(col("_grid")[axis], lit(1))

    def add_salts(df: DataFrame, axis: int) -> DataFrame:
        # Derive the salt from the row's values so that task retries are deterministic.
        salt = pmod(xxhash64(*df.columns), num_salts(axis))
        salted = df.join(lookup, key, "left").withColumn(f"_piece{axis}", salt)
        return salted.withColumn(
            f"_piece{1 - axis}", explode(sequence(lit(0), num_salts(1 - axis) - 1))
        ).drop("_grid")

    return (
        add_salts(left, 0)
        .join(add_salts(right, 1), [key, "_piece0", "_piece1"], how)
        .drop("_piece0", "_piece1")
    )
