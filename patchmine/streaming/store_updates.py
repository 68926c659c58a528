"""Streaming queries that run the refresh and split jobs on each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patchmine.plans.fetch import CommitTextProvider
from patchmine.plans.refresh import refresh_from_feed
from patchmine.plans.split import add_commits
from patchmine.sources.store import Store
from patchmine.streaming.feed import start_foreach_batch


def start_refresh(
    feed: DataFrame,
    store: Store,
    checkpoint: str,
    texts: CommitTextProvider,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies the change feed to a store built by the collect job.

    The store tracks the highest ``seq`` per path, including deleted paths, so stale rows and replayed
    batches are no-ops and no watermark is needed to drop late data.
    """
    return start_foreach_batch(
        feed, lambda batch: refresh_from_feed(store, batch, texts), checkpoint, interval
    )


def start_splitting(
    texts: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that adds each commit text to the patch, hunk and rejects tables exactly once."""
    return start_foreach_batch(
        texts, lambda batch: add_commits(store, batch), checkpoint, interval
    )
