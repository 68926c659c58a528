"""Daily counts of added, modified and deleted records.

Late changes must never be dropped, so a watermark cannot be used to bound streaming aggregation state. Instead,
changes are deduplicated against a table of those already counted, which is committed atomically with the counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from patchmine.functions.identifiers import is_cve_file
from patchmine.plans.background import Background
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Snapshot, Store
from patchmine.streaming.feed import start_foreach_batch

CHANGE_ACTIVITY = "change_activity"
COUNTED_CHANGES = "counted_changes"

_SECONDS_PER_DAY = 24 * 60 * 60
_LATE_THRESHOLD_MICROSECONDS = _SECONDS_PER_DAY * 1_000_000


def update_change_counts(store: Store, feed: DataFrame) -> Snapshot:
    """Add a batch to the ``changes`` counts per UTC day and type. ``late_changes`` counts those over a day late."""
    draft = store.draft()
    batch_counts_df = _to_change_counts(feed)
    draft.declare(COUNTED_CHANGES, feed.select("seq").schema)
    draft.declare(CHANGE_ACTIVITY, _aggregate_change_counts(batch_counts_df).schema)

    # The predicate is pushed down to the Parquet scan, which skips data older than the batch's earliest change.
    counted_df = draft.read(COUNTED_CHANGES).filter(
        col("seq") >= feed.agg(F.min("seq")).first()[0]
    )
    with Scratch(store.spark) as scratch, Background(store.spark) as background:
        new_changes_df, new_count = scratch.stage_and_count(
            batch_counts_df.join(counted_df, "seq", "left_anti")
        )
        background.run(draft.append, COUNTED_CHANGES, new_changes_df.select("seq"))
        existing_counts_df = draft.read(CHANGE_ACTIVITY).withColumnRenamed(
            "last_seq", "seq"
        )
        draft.replace(
            CHANGE_ACTIVITY,
            _aggregate_change_counts(new_changes_df.unionByName(existing_counts_df)),
        )
    return draft.publish(changes=new_count)


def start_activity_counts(
    feed: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Run ``update_change_counts`` on every micro-batch of the change feed."""
    return start_foreach_batch(
        feed.drop("content"),
        lambda batch_df: update_change_counts(store, batch_df),
        checkpoint,
        interval,
    )


def _to_change_counts(feed: DataFrame) -> DataFrame:
    """Return one row per CVE file change, deduplicated by ``seq``, with the count columns to aggregate."""
    delay_micros = unix_micros("pulled_at") - unix_micros("changed_at")
    utc_day = date_from_unix_date(
        floor(unix_seconds("changed_at") / _SECONDS_PER_DAY).cast("int")
    )
    changes_df = feed.filter(is_cve_file("path")).select(
        "seq",
        utc_day.alias("change_day"),
        "change_type",
        lit(1).alias("changes"),
        (delay_micros > _LATE_THRESHOLD_MICROSECONDS).cast("int").alias("late_changes"),
    )
    return changes_df.dropDuplicates(["seq"])


def _aggregate_change_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("change_day", "change_type").agg(
        F.sum("changes").alias("changes"),
        F.sum("late_changes").alias("late_changes"),
        F.max("seq").alias("last_seq"),
    )
