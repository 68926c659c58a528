"""Queries that build and refresh a store, and report on collection runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from patchmine.analytics import overview, timing
from patchmine.operators import changes, citations, diffs, records
from patchmine.operators.frames import count_by_source, union_by_name
from patchmine.operators.links import extract_commit_links
from patchmine.operators.skew import salted_join
from patchmine.plans import combine
from patchmine.plans.collect import collect, collect_cves
from patchmine.plans.fetch import (
    CommitTextProvider,
    fetch_commits,
    make_table_text_provider,
)
from patchmine.plans.reconcile import reconcile
from patchmine.plans.refresh import (
    classify_cve_changes,
    refetch_rejected,
    refresh_from_feed,
)
from patchmine.queries.workspace import create_temp_store, save_and_reload
from patchmine.schemas import HUNKS, PATCHES, REJECTS
from patchmine.sources.responses import RecordedResponses
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Snapshot
from patchmine.sources.tables import load_collection, load_for_parsing, load_table


def collect_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full collection and return link, commit, file and hunk counts per stored CVE."""
    return citations.cve_summary(
        _run_collection(spark, data_dir, "raw_cve").collection()
    )


def collect_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the previous checkout, incrementally apply the current one, and return each CVE's counts and action."""
    before = _run_collection(spark, data_dir, "raw_cve_prev")
    after = collect(
        before.store,
        load_table(spark, data_dir, "raw_cve"),
        _load_text_provider(spark, data_dir),
        "incremental",
    )
    return citations.cve_summary(after.collection()).join(
        classify_cve_changes(before, after), "path"
    )


def refresh_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a collection, merge the change feed as one batch, and return link, file and hunk counts per commit."""
    store = _run_collection(spark, data_dir, "raw_cve").store
    after = refresh_from_feed(
        store,
        load_table(spark, data_dir, "cve_changes"),
        _load_text_provider(spark, data_dir),
    )
    return citations.commit_summary(after.collection())


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild only the cve table of an older store, reconcile the other tables, and return row counts per commit."""
    store = _run_collection(spark, data_dir, "raw_cve_prev").store
    collect_cves(store, load_for_parsing(spark, data_dir, "raw_cve"))
    return citations.commit_summary(
        reconcile(store, _load_text_provider(spark, data_dir)).collection()
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, modified or deleted between the two checkouts."""
    return changes.snapshot_changes(
        load_table(spark, data_dir, "raw_cve_prev"),
        load_table(spark, data_dir, "raw_cve"),
    )


def changed_cve_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change feed, keeping the latest change for each CVE file."""
    return changes.latest_changes_with_versions(
        load_table(spark, data_dir, "cve_changes")
    )


def fetch_commit_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the cited commits that have no text yet, replaying recorded HTTP responses instead of using the network."""
    links = extract_commit_links(
        records.parse_cve_table(load_for_parsing(spark, data_dir, "raw_cve"))
    )
    source = RecordedResponses(load_table(spark, data_dir, "http_responses"))
    return fetch_commits(
        create_temp_store(spark),
        links,
        source,
        known=load_table(spark, data_dir, "commit_text"),
    )


def retry_rejected_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a collection, refetch the rejected commits, and return each cited commit's status before and after."""
    before = _run_collection(spark, data_dir, "raw_cve")
    after = refetch_rejected(
        before.store, RecordedResponses(load_table(spark, data_dir, "retry_responses"))
    )
    snapshot_by_status_column = {"status_before": before, "status_after": after}
    dfs = [
        after.read(PATCHES).select(
            "url", "message", struct("file_pos", "file_path").alias("file")
        ),
        after.read(HUNKS).select("url", "hunk_pos"),
    ]
    for name, snapshot in snapshot_by_status_column.items():
        dfs.append(
            snapshot.read(REJECTS)
            .filter("stage = 'diff'")
            .selectExpr("item AS url", f"reason AS {name}")
        )
    return (
        union_by_name(dfs)
        .groupBy("url")
        .agg(
            *(
                coalesce(F.max(name), lit("ok")).alias(name)
                for name in snapshot_by_status_column
            ),
            F.max("message").alias("message"),
            sort_array(collect_list("file"))["file_path"].alias("file_paths"),
            count("hunk_pos").alias("hunks"),
        )
    )


def merge_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored tables with a new collection. Return each CVE's origin and link, commit, file and hunk counts."""
    old = load_collection(spark, data_dir)
    new = _run_collection(spark, data_dir, "raw_cve").collection()
    merged = combine.merge_collections(old, new, create_temp_store(spark)).collection()
    found_in = (
        when(col("old") == 0, "new").when(col("new") == 0, "old").otherwise("both")
    )
    origins = count_by_source("cve_id", old=old.cve, new=new.cve).select(
        "cve_id", found_in.alias("found_in")
    )
    links = merged.repository.groupBy("cve_id", "url").agg(count("*").alias("links"))
    links_with_counts = salted_join(
        links,
        count_by_source("url", files=merged.patches, hunks=merged.hunks),
        "url",
        "left",
    )
    rows = union_by_name(
        [
            merged.cve.select("cve_id"),
            links_with_counts.withColumn("commits", expr("if(files > 0, links, 0)")),
        ]
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in ("links", "commits", "files", "hunks")
    ]
    return origins.join(rows.groupBy("cve_id").agg(*totals), "cve_id")


def fix_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time from fix commits to publication for each linked CVE."""
    cves = records.parse_cve_table(load_for_parsing(spark, data_dir, "raw_cve"))
    return timing.fix_lead_times(cves, load_table(spark, data_dir, "commit_text"))


def collection_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the records and commits that a collection would reject, without building the other tables."""
    prefiltered_records = records.parse_prefiltered_records(
        load_for_parsing(spark, data_dir, "raw_cve")
    )
    commits = diffs.validate_commits(load_for_parsing(spark, data_dir, "commit_text"))
    with Scratch(spark) as scratch:
        parsed = scratch.stage(
            prefiltered_records.select("path", "status", "cve_id", "reference_urls")
        )
        cited_urls = (
            extract_commit_links(parsed.filter(col("status") == "ok"))
            .select("url")
            .distinct()
        )
        return save_and_reload(
            REJECTS,
            records.record_rejects(parsed).union(
                diffs.cited_diff_rejects(cited_urls, commits)
            ),
        )


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CVEs per year that pass each pipeline stage, from raw record to usable code."""
    tree = load_for_parsing(spark, data_dir, "raw_cve")
    return overview.collection_funnel(
        tree, load_for_parsing(spark, data_dir, "commit_text")
    )


def _load_text_provider(spark: SparkSession, data_dir: str) -> CommitTextProvider:
    return make_table_text_provider(load_for_parsing(spark, data_dir, "commit_text"))


def _run_collection(spark: SparkSession, data_dir: str, table_name: str) -> Snapshot:
    return collect(
        create_temp_store(spark),
        load_for_parsing(spark, data_dir, table_name),
        _load_text_provider(spark, data_dir),
    )
