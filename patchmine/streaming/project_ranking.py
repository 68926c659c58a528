"""Incrementally maintain a ranking of projects by fix link count across inserts, updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patchmine.operators.ranking import top_k, with_percent_of_total
from patchmine.operators.records import digest_and_parse_files
from patchmine.plans.background import Background
from patchmine.plans.collect import write_record_tables
from patchmine.plans.refresh import TREE_INDEX, merge_records
from patchmine.schemas import REPOSITORY
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Draft, Store
from patchmine.streaming.feed import start_foreach_batch

PROJECT_LINKS = "project_links"
PROJECT_RANKING = "project_ranking"


def create_project_ranking(store: Store, tree: DataFrame, k: int = 10) -> None:
    """Build the initial ranking from a file tree, in a dedicated store with only the data needed for linking."""
    draft = store.draft()
    write_record_tables(draft, tree, "path", "cve_id", "reference_urls")
    draft.replace(
        PROJECT_LINKS,
        draft.read(REPOSITORY).groupBy("repo").agg(F.count("*").alias("links")),
    )
    _write_ranking(draft, k)
    draft.publish()


def update_project_ranking(store: Store, changes: DataFrame, k: int = 10) -> None:
    """Apply a batch of changes. Only projects whose link count changes are shuffled and written."""
    draft = store.draft()
    with Scratch(store.spark) as scratch, Background(store.spark) as background:
        records, count = scratch.stage_and_count(
            digest_and_parse_files(TREE_INDEX.changes_in_feed(draft, changes))
        )
        if not count:
            return
        link_deltas = merge_records(draft, records, count, scratch, background)
        net_deltas = scratch.stage(_sum_links_by_repo(link_deltas).filter("links != 0"))
        changed_repos = net_deltas.select("repo")
        old_counts = draft.read(PROJECT_LINKS).join(changed_repos, "repo", "left_semi")
        draft.merge(
            PROJECT_LINKS,
            _sum_links_by_repo(old_counts.union(net_deltas)).filter("links > 0"),
            changed_repos,
        )
        _write_ranking(draft, k)
    draft.publish(changed_files=count)


def start_project_ranking(
    feed: DataFrame,
    store: Store,
    checkpoint: str,
    interval: str | None = None,
    k: int = 10,
) -> StreamingQuery:
    """Start a streaming query that publishes the ranking after each micro-batch of the change feed."""
    return start_foreach_batch(
        feed,
        lambda batch: update_project_ranking(store, batch, k),
        checkpoint,
        interval,
    )


def _sum_links_by_repo(link_counts: DataFrame) -> DataFrame:
    return link_counts.groupBy("repo").agg(F.sum("links").alias("links"))


def _write_ranking(draft: Draft, k: int) -> None:
    draft.replace(
        PROJECT_RANKING,
        with_percent_of_total(
            top_k(draft.read(PROJECT_LINKS), "links", "repo", k), "links"
        ),
    )
