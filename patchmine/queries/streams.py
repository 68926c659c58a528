"""Backfill queries that replay recorded tables through the streaming jobs.

Each job stops after every input batch and restarts from its checkpoint, as it does in scheduled runs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds
from pyspark.sql.streaming import StreamingQuery

from patchmine.operators.citations import link_summary
from patchmine.plans.collect import collect
from patchmine.plans.fetch import make_table_text_provider
from patchmine.plans.split import add_commits, split_summary
from patchmine.queries.workspace import create_temp_store
from patchmine.sources.scratch import create_work_folder
from patchmine.sources.store import Snapshot, Store
from patchmine.sources.tables import load_for_parsing, load_table
from patchmine.streaming import activity, link_queue, project_ranking, store_updates
from patchmine.streaming.feed import replay_as_stream

StreamingJob = Callable[[DataFrame, Store, str], StreamingQuery]


def refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the record tree into a store, apply the change stream, and return file and hunk counts per link."""
    store = create_temp_store(spark)
    text_provider = make_table_text_provider(
        load_for_parsing(spark, data_dir, "commit_text")
    )
    collect(store, load_for_parsing(spark, data_dir, "raw_cve"), text_provider)
    snapshot = _backfill_changes(
        partial(store_updates.start_refresh, texts=text_provider), store, data_dir
    )
    links = link_summary(snapshot.collection())
    return links.select(
        "cve_id", "commit_hash", "reference_url", "ref_pos", "files", "hunks"
    )


def stream_new_commit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue of fix commits referenced in the change stream but not in the record tree."""
    store = create_temp_store(spark)
    link_queue.create_link_queue(store, load_for_parsing(spark, data_dir, "raw_cve"))
    return _backfill_changes(link_queue.start_link_queue, store, data_dir).read(
        link_queue.LINK_QUEUE
    )


def stream_top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten projects with the most fix links after applying the change stream."""
    store = create_temp_store(spark)
    project_ranking.create_project_ranking(
        store, load_for_parsing(spark, data_dir, "raw_cve")
    )
    snapshot = _backfill_changes(project_ranking.start_project_ranking, store, data_dir)
    return snapshot.read(project_ranking.PROJECT_RANKING)


def stream_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, modified and deleted records per day, handling late and duplicate events."""
    snapshot = _backfill_changes(
        activity.start_activity_counts, create_temp_store(spark), data_dir
    )
    if not snapshot.version:
        snapshot = activity.update_change_counts(
            snapshot.store, load_table(spark, data_dir, "cve_changes").limit(0)
        )
    return snapshot.read(activity.CHANGE_ACTIVITY)


def stream_split_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split commit texts as they arrive, and return each commit's status and file, hunk and line counts."""
    commit_text = load_table(spark, data_dir, "commit_text")
    snapshot = _run_backfill(
        store_updates.start_splitting,
        create_temp_store(spark),
        commit_text,
        F.hash("url"),
    )
    return split_summary(
        snapshot
        if snapshot.version
        else add_commits(snapshot.store, commit_text.limit(0))
    )


def _backfill_changes(job: StreamingJob, store: Store, data_dir: str) -> Snapshot:
    return _run_backfill(
        job,
        store,
        load_table(store.spark, data_dir, "cve_changes"),
        unix_seconds("pulled_at"),
    )


def _run_backfill(
    job: StreamingJob, store: Store, source_df: DataFrame, order_col: Column
) -> Snapshot:
    work_dir = create_work_folder(store.spark, "backfill")
    for stream in replay_as_stream(source_df, order_col, work_dir):
        job(stream, store, f"{work_dir}/checkpoint").awaitTermination()
    return store.snapshot()
