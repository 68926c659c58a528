"""Record version history with validity ranges (SCD Type 2), for point-in-time queries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from patchmine.functions.identifiers import content_digest, is_cve_file
from patchmine.functions.urls import strip_query_and_fragment
from patchmine.operators.frames import first_per_key, union_by_name
from patchmine.operators.links import extract_commit_citations
from patchmine.operators.records import parse_records, passes_commit_gate
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Snapshot, Store

HISTORY = "cve_history"

# Split the feed into this many periods to limit skew, so no single task sorts all changes for a hot path.
_PERIODS = 1024
_INITIAL_SEQ = -(2**63)
_VERSION_KEY = ["path", "seq"]


def build_history(store: Store, tree: DataFrame, feed: DataFrame) -> Snapshot:
    """Publish one row per CVE file and version, built from a checkout and the subsequent change feed.

    Any content change starts a new version; a deletion closes the current version without creating one. A version is
    valid from ``from_seq`` (null if it came from the checkout) to ``to_seq`` (null if current). Its ``commit_urls`` are
    derived from that version alone. Invalid versions are retained with their ``status``.
    """
    with Scratch(store.spark) as scratch:
        states, seq_bounds = scratch.stage_and_measure(
            _parse_file_states(tree, feed),
            low=F.min("from_seq"),
            high=F.max("from_seq"),
        )
        period_width = (
            (seq_bounds["high"] or 0) - (seq_bounds["low"] or 0)
        ) // _PERIODS + 1
        timeline = states.select(
            *_VERSION_KEY,
            "changed_at",
            "digest",
            expr(f"seq DIV {period_width}").alias("period"),
        )
        versions = _build_version_ranges(
            scratch.stage(_filter_changed_states(timeline))
        )
        history_rows = (
            states.join(versions, _VERSION_KEY)
            .join(_aggregate_commit_urls(states), _VERSION_KEY, "left")
            .select(
                "path",
                "version_no",
                "from_seq",
                col("end.seq").alias("to_seq"),
                col("changed_at").alias("valid_from"),
                col("end.changed_at").alias("valid_to"),
                "status",
                "cve_id",
                coalesce("commit_urls", array()).alias("commit_urls"),
                "content",
            )
        )
        draft = store.draft()
        return draft.publish(versions=draft.replace(HISTORY, history_rows))


def tree_at(history: DataFrame, seq: int) -> DataFrame:
    """Return each record's ``path`` and ``content`` as of change ``seq``, usable as input to a collection run."""
    has_started = isnull("from_seq") | (col("from_seq") <= seq)
    has_ended = col("to_seq") <= seq
    return history.filter(has_started & (isnull("to_seq") | ~has_ended)).select(
        "path", "content"
    )


def _parse_file_states(tree: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one parsed row per state of each CVE file. Null content means the file does not exist."""
    content = when(col("change_type") != "deleted", col("content")).alias("content")
    changes = feed.select(
        "path", col("seq").alias("from_seq"), "changed_at", content
    ).filter(is_cve_file("path"))
    initial_files = tree.select("path", "content").filter(is_cve_file("path"))
    states = union_by_name(
        [initial_files, changes.dropDuplicates(["path", "from_seq"])]
    ).withColumns(
        {
            "seq": coalesce("from_seq", lit(_INITIAL_SEQ)),
            "digest": content_digest("content"),
        }
    )
    return parse_records(states).select(
        *states.columns, "status", "cve_id", "reference_urls"
    )


def _filter_changed_states(timeline: DataFrame) -> DataFrame:
    """Return the states whose digest differs from the previous state of the same path."""
    with_previous = _scan(timeline, F.max, struct("seq", "digest"))
    return with_previous.filter(
        ~col("digest").eqNullSafe(coalesce("near", "far")["digest"])
    ).select(timeline.columns)


def _build_version_ranges(change_points: DataFrame) -> DataFrame:
    """Assign a ``version_no`` to each change point other than a deletion, with the next change point as its ``end``."""
    with_end = _scan(
        change_points, F.min, struct("seq", "changed_at"), desc
    ).withColumn("end", coalesce("near", "far"))
    with_counts = _scan(
        with_end.filter(isnotnull("digest")).drop("near", "far"), F.sum, lit(1)
    )
    version_no = (zeroifnull("near") + zeroifnull("far") + 1).cast("int")
    return with_counts.select(*_VERSION_KEY, "end", version_no.alias("version_no"))


def _scan(
    states: DataFrame, agg_func: Callable, value: Column, sort_order: Callable = asc
) -> DataFrame:
    """Add running aggregates of a path's preceding states: ``near`` within the period, ``far`` over prior periods."""

    def preceding_window(order_col: str, *partition_cols: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_order(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    period_aggs = states.groupBy("path", "period").agg(agg_func(value).alias("far"))
    across_periods = period_aggs.withColumn(
        "far", agg_func("far").over(preceding_window("period", "path"))
    )
    within_period = states.withColumn(
        "near", agg_func(value).over(preceding_window("seq", "path", "period"))
    )
    return within_period.join(across_periods, ["path", "period"])


def _aggregate_commit_urls(states: DataFrame) -> DataFrame:
    citations = extract_commit_citations(
        states.filter(passes_commit_gate() & (col("status") == "ok")), *_VERSION_KEY
    )
    links = first_per_key(citations, [*_VERSION_KEY, "commit_hash"], ["ref_pos"])
    return links.groupBy(_VERSION_KEY).agg(
        sort_array(collect_set(strip_query_and_fragment("reference_url"))).alias(
            "commit_urls"
        )
    )
