"""Join a corpus with results derived from it, using a broadcast join for small row counts and a shuffle join otherwise.

Join keys can be heavily skewed: one duplicate group, line or source may account for a third of all rows. The operators
already compute group sizes, so shuffle joins use them to salt hot keys across many tasks, independently of adaptive
query execution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# With a few numeric columns per row, this many rows make a broadcast of tens of megabytes.
MAX_BROADCAST_ROWS, NARROW_ROW_BYTES = 500_000, 64

# Hot keys are split into salt buckets of this many rows, or this fraction of all rows if that is larger.
PIECE_ROWS, PIECE_SHARE = 100_000, 1e-5


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is small enough. Otherwise the join will shuffle."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def join_verdicts(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``documents`` with per-document ``results`` on ``doc_id`` (null-safe) and ``text_hash``."""
    same_id = documents["doc_id"].eqNullSafe(results["doc_id"])
    return documents.join(
        results, same_id & (xxhash64(documents["text"]) == results["text_hash"]), how
    )


def skew_aware_join(
    df: DataFrame,
    groups: DataFrame,
    group_count: int,
    key: str | list[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` with a materialized table of ``group_count`` groups, salting hot keys.

    The ``size`` column of ``groups`` holds the number of rows per ``key``. The result is the same as a plain join. Only
    the list of hot keys is always broadcast, and it has fewer than ``1 / PIECE_SHARE`` entries. The salt is a hash of
    the row's values, so it is deterministic across task retries.
    """
    key = [key] if isinstance(key, str) else key
    if group_count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(groups), key, how)

    total_rows = groups.agg(F.sum(size)).first()[0] or 0
    num_buckets = greatest(
        ceil(col(size) / max(PIECE_ROWS, total_rows * PIECE_SHARE)), lit(1)
    )
    hot_keys = broadcast(
        groups.filter(num_buckets > 1)
        .groupBy(key)
        .agg(F.min(num_buckets).alias("_pieces"))
    )
    salt = pmod(xxhash64(*df.columns), coalesce("_pieces", lit(1)))
    salted_df = df.join(hot_keys, key, "left").withColumn("_piece", salt)
    replicated_groups = groups.withColumn(
        "_piece", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_groups, [*key, "_piece"], how).drop(
        "_pieces", "_piece"
    )
