"""A queue of fix commit links first seen in the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patchmine.functions.identifiers import is_cve_file
from patchmine.operators.links import (
    LINK_KEY,
    extract_commit_citations,
    dedupe_citations,
)
from patchmine.operators.records import parse_cve_table
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Store
from patchmine.streaming.feed import start_foreach_batch

KNOWN_LINKS = "known_links"
LINK_QUEUE = "link_queue"

_QUEUE_SCHEMA = "cve_id string, commit_hash string, first_seq bigint, url string, changed_at timestamp"


def create_link_queue(store: Store, tree_df: DataFrame) -> None:
    """Create an empty queue and record the links already in ``tree_df``, so that they are never enqueued."""
    draft = store.draft()
    draft.replace(
        KNOWN_LINKS,
        extract_commit_citations(parse_cve_table(tree_df)).select(*LINK_KEY).distinct(),
        bucket_by="cve_id",
    )
    draft.declare(LINK_QUEUE, StructType.fromDDL(_QUEUE_SCHEMA), bucket_by="cve_id")
    draft.publish()


def enqueue_links(store: Store, changes_df: DataFrame) -> None:
    """Upsert a batch's new links into the queue. A late-arriving change replaces an entry if its ``seq`` is lower."""
    draft = store.draft()
    versions_df = changes_df.filter(
        (col("change_type") != "deleted") & is_cve_file("path")
    )
    citations_df = extract_commit_citations(
        parse_cve_table(versions_df, "seq", "changed_at"), "seq", "changed_at"
    )
    links_df = dedupe_citations(citations_df, "seq").withColumnRenamed(
        "seq", "first_seq"
    )

    key_conditions = [col(f"new.{name}") == col(f"queued.{name}") for name in LINK_KEY]
    is_not_earlier = col("new.first_seq") >= col("queued.first_seq")
    with Scratch(store.spark) as scratch:
        links_df = scratch.stage(
            links_df.select(StructType.fromDDL(_QUEUE_SCHEMA).names)
        )
        cve_filter = KeyFilter.of_ids(links_df.select("cve_id"))
        known_df, queued_df = (
            draft.search(name, cve_filter).join(links_df, list(LINK_KEY), "left_semi")
            for name in (KNOWN_LINKS, LINK_QUEUE)
        )
        new_links_df = links_df.join(known_df, list(LINK_KEY), "left_anti")
        upserts_df, upsert_count = scratch.stage_and_count(
            new_links_df.alias("new").join(
                queued_df.alias("queued"),
                [*key_conditions, is_not_earlier],
                "left_anti",
            )
        )
        if upsert_count:
            draft.merge(LINK_QUEUE, upserts_df, upserts_df.select(*LINK_KEY))
            draft.publish(queued=upsert_count)


def start_link_queue(
    feed: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Run ``enqueue_links`` on every micro-batch of the change feed."""
    return start_foreach_batch(
        feed, lambda batch_df: enqueue_links(store, batch_df), checkpoint, interval
    )
