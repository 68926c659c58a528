"""Reference counts of the links to each commit, maintained incrementally from link deltas.

A commit is split into files and hunks when it gains its first link and deleted when it loses its last. Storing the
counts makes it possible to detect both cases without scanning other CVEs' links or the stored files.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from patchmine.operators.frames import union_by_name
from patchmine.schemas import COMMIT_LINKS, REJECTS, REPOSITORY
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.store import Draft, Snapshot


def count_links(repository: DataFrame) -> DataFrame:
    """Return the number of ``links`` for each cited ``url``."""
    return repository.groupBy("url").agg(count("*").alias("links"))


def apply_link_deltas(snapshot: Snapshot, deltas: DataFrame) -> DataFrame:
    """Return each affected ``url`` with its ``earlier_links``, its updated ``links`` and a ``rejected`` flag.

    ``deltas`` holds a ``url`` and the signed change in its ``links``. A store that was not built by this pipeline has
    no stored counts, so they are computed from its links for the affected URLs.
    """
    affected_urls = deltas.select("url").distinct()
    url_filter = KeyFilter.of(affected_urls)
    if COMMIT_LINKS in snapshot:
        counts = snapshot.search(COMMIT_LINKS, url_filter)
    else:
        counts = count_links(snapshot.search(REPOSITORY, url_filter))
    state_dfs = [counts.withColumn("earlier_links", col("links"))]
    if REJECTS in snapshot:
        rejects = snapshot.search(REJECTS, replace(url_filter, column="item")).filter(
            "stage = 'diff'"
        )
        state_dfs.append(rejects.selectExpr("item AS url", "true AS rejected"))
    previous_state = union_by_name(state_dfs).join(affected_urls, "url", "left_semi")
    return (
        union_by_name(
            [previous_state, deltas.selectExpr("url", "links", "false AS rejected")]
        )
        .groupBy("url")
        .agg(
            zeroifnull(F.sum("earlier_links")).alias("earlier_links"),
            F.sum("links").alias("links"),
            F.max("rejected").alias("rejected"),
        )
    )


def merge_counts(draft: Draft, counts: DataFrame) -> None:
    """Upsert the changed counts from ``apply_link_deltas`` if the store tracks them, deleting any that reach zero."""
    if COMMIT_LINKS in draft:
        changed_counts = counts.filter("links != earlier_links")
        draft.merge(
            COMMIT_LINKS,
            changed_counts.filter("links > 0").select("url", "links"),
            changed_counts.select("url"),
        )
