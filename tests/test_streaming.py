from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from patchmine.plans.split import add_commits, split_summary
from patchmine.streaming import activity, link_queue, project_ranking, store_updates
from patchmine.streaming.feed import start_foreach_batch, read_feed, replay_as_stream
from tests import samples
from tests.helpers import rows, settings
from tests.samples import (
    change,
    commit_url,
    cve_id,
    make_single_file_diff,
    path,
    record,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Write a batch to the landing directory, then run a streaming query from its checkpoint until it catches up."""
    batch_ids = count()

    def run_batch(start_query, batch_df):
        batch_df.coalesce(1).write.parquet(
            str(tmp_path / "landing" / str(next(batch_ids)))
        )
        stream_df = read_feed(spark, str(tmp_path / "landing"), batch_df.schema)
        start_query(stream_df, store, str(tmp_path / "checkpoint")).awaitTermination()
        return store.snapshot()

    return run_batch


def test_replay_delivers_every_row_once_and_in_order(spark, tmp_path):
    cumulative_rows = [
        rows(
            spark.read.option("recursiveFileLookup", True).parquet(
                str(tmp_path / "landing")
            )
        )
        for _ in replay_as_stream(spark.range(9), col("id"), str(tmp_path))
    ]
    assert cumulative_rows == [
        [(value,) for value in range(size)] for size in (3, 6, 9)
    ]


def test_commit_splitting_is_idempotent_after_post_publish_crash(spark, deliver):
    def start_failing_query(stream_df, store, checkpoint_dir):
        def split_then_fail(batch_df):
            add_commits(store, batch_df)
            raise ConnectionError("lost before the batch was acknowledged")

        return start_foreach_batch(stream_df, split_then_fail, checkpoint_dir)

    with pytest.raises(StreamingQueryException):
        deliver(
            start_failing_query,
            samples.create_commit_text_df(
                spark, {"a": make_single_file_diff("a.c", hunks=2), "b": None}
            ),
        )
    overlapping_df = samples.create_commit_text_df(
        spark,
        {"a": make_single_file_diff("a.c", hunks=2), "c": make_single_file_diff("c.c")},
    )
    recovered_snapshot = deliver(
        store_updates.start_splitting, overlapping_df.union(overlapping_df)
    )
    assert rows(split_summary(recovered_snapshot)) == [
        ("a", "ok", 1, 2, 4),
        ("b", "missing", 0, 0, 0),
        ("c", "ok", 1, 1, 2),
    ]

    refetched_snapshot = deliver(
        store_updates.start_splitting,
        samples.create_commit_text_df(spark, {"b": make_single_file_diff("b.c")}),
    )
    assert ("b", "ok", 1, 1, 2) in rows(split_summary(refetched_snapshot))


def test_link_queue_keeps_earliest_reference_per_new_link(spark, store, deliver):
    known_url = commit_url("a")
    new_url = commit_url("b")
    link_queue.create_link_queue(
        store, samples.tree(spark, {path(1): record(1, known_url)})
    )
    deliver(
        link_queue.start_link_queue,
        samples.feed(spark, change(5, path(1), record(1, known_url, new_url))),
    )
    fork_url = commit_url("b", "fork/parser")
    late_and_deleted_df = samples.feed(
        spark, change(3, path(1), record(1, fork_url)), change(9, path(1), None)
    )
    deliver(link_queue.start_link_queue, late_and_deleted_df)
    final_snapshot = deliver(
        link_queue.start_link_queue,
        samples.feed(spark, change(7, path(1), record(1, new_url))),
    )
    assert rows(
        final_snapshot.read(link_queue.LINK_QUEUE), "cve_id", "first_seq", "url"
    ) == [(cve_id(1), 3, fork_url)]


def test_activity_counts_distinct_changes_by_utc_day_including_late_events(
    spark, deliver
):
    on_time = change(1, path(1), "{}")
    at_lateness_threshold = change(23, path(2), "{}", hours_late=24)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        deliver(
            activity.start_activity_counts,
            samples.feed(
                spark, on_time, at_lateness_threshold, change(900, path(1), None)
            ),
        )
        very_late = change(2, path(3), "{}", hours_late=2000)
        batch_df = samples.feed(
            spark, on_time, very_late, very_late, change(3, "cves/delta.json", "{}")
        )
        final_snapshot = deliver(activity.start_activity_counts, batch_df)
    assert rows(final_snapshot.read(activity.CHANGE_ACTIVITY)) == [
        (date(2024, 12, 1), "modified", 3, 1, 23),
        (date(2025, 1, 7), "deleted", 1, 0, 900),
    ]


def test_ranking_drops_removed_links_and_ignores_stale_updates(spark, store, deliver):
    old_url = commit_url("a", "acme/old")
    new_url = commit_url("b", "acme/new")
    files = {path(1): record(1, old_url), path(2): record(2, old_url)}
    project_ranking.create_project_ranking(store, samples.tree(spark, files))
    first_snapshot = deliver(
        project_ranking.start_project_ranking,
        samples.feed(spark, change(5, path(1), record(1, new_url))),
    )
    assert rows(
        first_snapshot.read(project_ranking.PROJECT_RANKING), "rank", "percent"
    ) == [(1, 50.0), (2, 50.0)]
    batch_df = samples.feed(
        spark, change(4, path(1), record(1, old_url)), change(6, path(2), None)
    )
    final_snapshot = deliver(project_ranking.start_project_ranking, batch_df)
    assert rows(final_snapshot.read(project_ranking.PROJECT_RANKING)) == [
        (1, "https://github.com.example/acme/new", 1, 100.0)
    ]


def test_ranking_update_writes_only_changed_counts(spark, store):
    files = {
        path(number): record(number, commit_url("a", f"acme/p{number}"))
        for number in range(20)
    }
    project_ranking.create_project_ranking(store, samples.tree(spark, files))
    relinked_record = record(1, commit_url("a", "acme/p2"))
    retitled_record = record(3, commit_url("a", "acme/p3"), title="t")
    batch_df = samples.feed(
        spark, change(1, path(1), relinked_record), change(2, path(3), retitled_record)
    )
    project_ranking.update_project_ranking(store, batch_df, k=1)
    snapshot = store.snapshot()
    written_df = spark.read.parquet(snapshot.folders(project_ranking.PROJECT_LINKS)[-1])
    assert {repo.rpartition("/")[2] for (repo,) in rows(written_df, "repo")} == {
        "p1",
        "p2",
    }
    assert snapshot.read(project_ranking.PROJECT_LINKS).count() == 19
    assert rows(snapshot.read(project_ranking.PROJECT_RANKING)) == [
        (1, "https://github.com.example/acme/p2", 2, 100.0)
    ]
