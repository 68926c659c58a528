"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from patchmine.analytics import (
    clusters,
    fixes,
    overview,
    patterns,
    rankings,
    sizes,
    sketches,
    timing,
    trends,
)
from patchmine.functions.urls import CODE_HOST_DOMAINS
from patchmine.learning import repairs, severity, suggestions, vulnerable_code, weakness
from patchmine.learning.evaluation import ModelResult, load_model, save_model
from patchmine.operators import citations, fields, text_tables
from patchmine.operators.frames import get_table_shapes
from patchmine.operators.links import extract_commit_links
from patchmine.plans import (
    combine,
    exports,
    fetch,
    history,
    maintenance,
    products,
    wide_table,
)
from patchmine.plans.collect import MODES, collect, collect_changed_paths
from patchmine.plans.reconcile import reconcile
from patchmine.plans.refresh import refetch_rejected, refresh_from_feed
from patchmine.plans.report import HEADLINES, write_report
from patchmine.plans.withdraw import withdraw_cves
from patchmine.queries.catalog import all_queries
from patchmine.schemas import (
    CHANGE_FEED_SCHEMA,
    COMMIT_TEXT,
    COMMIT_TEXT_SCHEMA,
    CORE_TABLES,
    CVE,
    INPUT_SCHEMAS,
    PRODUCT_INDEX,
    REJECTS,
    REPOSITORY,
    TREE_SCHEMA,
    Collection,
)
from patchmine.session import get_session
from patchmine.sources.json_tree import (
    list_json_files,
    convert_json_tree_to_parquet,
    read_json_tree,
)
from patchmine.sources.responses import LiveResponses, RecordedResponses, ResponseSource
from patchmine.sources.store import Snapshot, Store, save_table
from patchmine.sources.tables import load_collection, repartition_if_needed
from patchmine.streaming import activity, link_queue, project_ranking, store_updates
from patchmine.streaming.feed import read_feed

ANALYSES: dict[str, Callable[[Collection], DataFrame]] = {
    "audit": overview.audit,
    "cve_hunks": citations.cve_hunks,
    "cve_fix_sizes": fixes.cve_fix_sizes,
    "fix_size_by_severity": fixes.fix_size_by_severity,
    "cwe_language_matrix": fixes.cwe_language_matrix,
    "repository_profiles": fixes.repository_profiles,
    "most_fixed_files": fixes.most_fixed_files,
    "fix_patterns": patterns.replaced_calls,
    "top_cited_patch_languages": rankings.top_cited_patch_languages,
    "top_cited_hunk_languages": rankings.top_cited_hunk_languages,
    "top_cwes": lambda tables: rankings.top_cwes(tables.cve),
    "top_cwes_per_year": lambda tables: rankings.top_cwes_per_year(tables.cve),
    "metric_entries": lambda tables: fields.metric_entries(tables.cve),
    "language_share_by_year": lambda tables: trends.language_share_by_year(
        tables.repository, tables.patches
    ),
    "cve_fix_clusters": lambda tables: clusters.cve_fix_clusters(tables.repository),
    "repository_families": lambda tables: clusters.repository_families(
        tables.repository
    ),
    "trim_hunks_by_language": lambda tables: sizes.trim_by_language(tables.hunks),
    "hunk_length_inliers": lambda tables: sizes.hunk_length_inliers(tables.hunks),
    "ratio_histogram_global": lambda tables: sizes.ratio_histogram_global(tables.hunks),
    "approx_distinct_counts": lambda tables: sketches.distinct_counts(
        tables.repository
    ),
    "approx_size_quantiles": lambda tables: sketches.size_quantiles(tables.hunks),
    "approx_frequent_words": lambda tables: sketches.frequent_words(tables.hunks),
}

# Each entry takes the tables and a saved model, or None to train a new one.
MODELS: dict[str, Callable[..., ModelResult]] = {
    "cve_weakness": lambda tables, model: weakness.predict_cve_weakness(
        tables.cve, model
    ),
    "cve_severity": lambda tables, model: severity.predict_severity(tables.cve, model),
    "commit_weakness": weakness.classify_commits,
    "vulnerable_code": lambda tables, model: vulnerable_code.predict_vulnerable_code(
        tables.hunks, model
    ),
    "fix_suggestions": lambda tables, model: suggestions.suggest_for_held_out(
        tables.hunks, model
    ),
    "repairs": lambda tables, model: repairs.repair_held_out(tables.hunks, model),
}

_OPTIONS = {
    "--store": {"required": True, "help": "folder of the store"},
    "--output": {"required": True, "help": "folder to write to"},
    "--save-to": {
        "help": "store to publish the result in; without it the first rows are printed"
    },
    "--save-model": {"help": "new folder for the fitted model"},
    "--model": {"help": "folder of a saved model to apply instead of training one"},
    "--old-store": {
        "required": True,
        "help": "folder of the store whose rows give way",
    },
    "--languages": {
        "required": True,
        "nargs": "+",
        "help": "language labels, such as C and C++",
    },
    "--seq": {
        "required": True,
        "type": int,
        "help": "the last change to take into account",
    },
    "--wide": {
        "action": "store_true",
        "help": "also keep the cve table that has a column for every key",
    },
    "--tree": {
        "required": True,
        "help": "folder of JSON records, or a table of them ending in .parquet",
    },
    "--changed-paths": {
        "help": "text file with a changed path per line; only those files of the tree are opened"
    },
    "--ids": {"required": True, "help": "text file with a CVE id per line"},
    "--product": {
        "required": True,
        "help": "the product's name, exactly as the records have it",
    },
    "--vendor": {"help": "only this vendor's product of that name"},
    "--changes": {"required": True, "help": "Parquet table of record changes"},
    "--table": {"required": True, "choices": CORE_TABLES},
    "--flat-cve": {
        "required": True,
        "help": "Parquet cve table whose values are all text",
    },
    "--data": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--mode": {"choices": MODES, "default": "full"},
    "--run-id": {
        "help": "repeat it after a failure to skip the steps that were finished"
    },
    "--commit-text": {
        "help": "Parquet table of commit texts that were fetched earlier"
    },
    "--fetch-into": {"help": "separate store that keeps fetched commit texts"},
    "--responses": {
        "help": "Parquet table of recorded HTTP responses to use in place of the network"
    },
    "--hosts": {
        "nargs": "+",
        "default": CODE_HOST_DOMAINS,
        "help": "the only hosts to send requests to",
    },
    "--max-concurrent": {
        "type": int,
        "default": 8,
        "help": "requests in flight at once",
    },
    "--requests-per-second": {
        "type": float,
        "default": 10.0,
        "help": "budget of each host for the whole cluster",
    },
    "--patience": {
        "type": float,
        "default": 7_200.0,
        "help": "seconds to wait for a throttled host before stopping",
    },
    "--waves": {
        "type": int,
        "default": 8,
        "help": "parts in which fetched texts are published",
    },
    "--retry-failed": {
        "action": "store_true",
        "help": "try commits again that had no usable text",
    },
    "--feed": {
        "required": True,
        "help": "landing folder to which Parquet files are added",
    },
    "--checkpoint": {
        "required": True,
        "help": "folder that records the stream's progress",
    },
    "--interval": {
        "help": "keep polling, as in '5 minutes'; without it the job ends once it has caught up"
    },
    "--max-batch-bytes": {
        "type": int,
        "help": "split a backlog into batches of about this size",
    },
}
_NETWORK_OPTIONS = (
    "--responses",
    "--hosts",
    "--max-concurrent",
    "--requests-per-second",
    "--patience",
    "--waves",
)
_COMMIT_TEXT_OPTIONS = ("--commit-text", "--fetch-into", *_NETWORK_OPTIONS)
_STREAM_OPTIONS = (
    "--feed",
    "--store",
    "--checkpoint",
    "--interval",
    "--max-batch-bytes",
)

Job = Callable[[SparkSession, Namespace], Snapshot | DataFrame]

_COMMANDS: dict[str, tuple[Job, Sequence[str], Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the published snapshot's report or the first rows of the result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.job(get_session(), args)
    if isinstance(result, Snapshot):
        print(json.dumps({"version": result.version, **result.report}, indent=2))
    else:
        result.show(50, truncate=120)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patchmine", description="Collect and analyse vulnerability fixes."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options, choices) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _register_command(
    name: str, *options: str, choices: Sequence[str] = ()
) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, options, choices)
        return job

    return register


@_register_command(
    "collect",
    "--tree",
    "--store",
    "--mode",
    "--changed-paths",
    "--run-id",
    "--wide",
    "--retry-failed",
    *_COMMIT_TEXT_OPTIONS,
)
def _collect(spark: SparkSession, args: Namespace) -> Snapshot:
    """Build or update the four core tables from a tree of CVE records."""
    if args.changed_paths and (args.mode == "fresh" or _is_parquet_path(args.tree)):
        raise SystemExit(
            "--changed-paths needs a checkout folder, and does not go with a fresh collection"
        )
    store = Store(spark, args.store)
    text_provider = _build_commit_text_loader(spark, args)
    if args.retry_failed and args.fetch_into and REJECTS in store.snapshot():
        _retry_rejected(spark, args)
    if args.changed_paths:
        inputs = store, args.tree, _lines(spark, args.changed_paths, "path")
        core_snapshot = collect_changed_paths(*inputs, text_provider)
        update_wide_table = wide_table.collect_wide_paths
    else:
        inputs = store, (
            _read_tree(spark, args) if _is_parquet_path(args.tree) else args.tree
        )
        core_snapshot = collect(*inputs, text_provider, args.mode, args.run_id)
        update_wide_table = (
            wide_table.collect_wide_table
            if args.mode == "incremental"
            else wide_table.build_wide_table
        )
    if not args.wide:
        return core_snapshot
    wide_snapshot = update_wide_table(*inputs)
    return replace(
        wide_snapshot,
        report={**core_snapshot.report, **wide_snapshot.shapes(wide_table.WIDE)},
    )


@_register_command(
    "refresh", "--changes", "--store", "--retry-failed", *_COMMIT_TEXT_OPTIONS
)
def _refresh(spark: SparkSession, args: Namespace) -> Snapshot:
    """Merge a batch of record changes into an existing store."""
    text_provider = _build_commit_text_loader(spark, args)
    if args.retry_failed and args.fetch_into:
        _retry_rejected(spark, args)
    return refresh_from_feed(
        Store(spark, args.store),
        _read_changes(spark, args),
        text_provider,
        args.retry_failed,
    )


@_register_command("retry-rejected", "--store", "--fetch-into", *_NETWORK_OPTIONS)
def _retry_rejected(spark: SparkSession, args: Namespace) -> Snapshot:
    """Refetch a store's rejected commits and add those whose text is now complete."""
    cache = _open_fetch_cache(spark, args) if args.fetch_into else None
    return refetch_rejected(
        Store(spark, args.store), _build_response_source(spark, args), cache, args.waves
    )


@_register_command("fetch", "--store", "--output", "--retry-failed", *_NETWORK_OPTIONS)
def _fetch(spark: SparkSession, args: Namespace) -> Snapshot:
    """Fetch the text of each commit referenced by a store and cache it in a separate store."""
    cache = Store(spark, args.output)
    links_df = _load_tables(spark, args).repository
    fetch.fetch_commits(
        cache,
        links_df,
        _build_response_source(spark, args),
        waves=args.waves,
        retry_failed=args.retry_failed,
    )
    return cache.snapshot()


@_register_command("pack-tree", "--tree", "--output")
def _pack_tree(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert a directory of small JSON files into a single Parquet table."""
    convert_json_tree_to_parquet(spark, args.tree, args.output)
    return get_table_shapes({args.output: spark.read.parquet(args.output)})


@_register_command("build-wide", "--tree", "--store")
def _build_wide(spark: SparkSession, args: Namespace) -> Snapshot:
    """Build the wide cve table, with one column per key found in any record."""
    return wide_table.build_wide_table(
        Store(spark, args.store), _read_tree(spark, args)
    )


@_register_command("refresh-wide", "--changes", "--store")
def _refresh_wide(spark: SparkSession, args: Namespace) -> Snapshot:
    """Merge a batch of record changes into the wide cve table."""
    return wide_table.refresh_wide_table(
        Store(spark, args.store), _read_changes(spark, args)
    )


@_register_command("stream-refresh", *_STREAM_OPTIONS, *_COMMIT_TEXT_OPTIONS)
def _stream_refresh(spark: SparkSession, args: Namespace) -> Snapshot:
    """Merge a stream of record changes into an existing store."""
    return _run_stream(
        spark,
        args,
        store_updates.start_refresh,
        texts=_build_commit_text_loader(spark, args),
    )


@_register_command("stream-split", *_STREAM_OPTIONS)
def _stream_split(spark: SparkSession, args: Namespace) -> Snapshot:
    """Parse a stream of commit texts into patch and hunk tables in a dedicated store."""
    return _run_stream(spark, args, store_updates.start_splitting, COMMIT_TEXT_SCHEMA)


@_register_command("stream-activity", *_STREAM_OPTIONS)
def _stream_activity(spark: SparkSession, args: Namespace) -> Snapshot:
    """Count added, modified and deleted records per day."""
    return _run_stream(spark, args, activity.start_activity_counts)


@_register_command("stream-links", "--tree", *_STREAM_OPTIONS)
def _stream_links(spark: SparkSession, args: Namespace) -> Snapshot:
    """Queue fix commits that are referenced in the change feed but not in the initial record tree."""
    store = Store(spark, args.store)
    if link_queue.LINK_QUEUE not in store.snapshot():
        link_queue.create_link_queue(store, _read_tree(spark, args))
    return _run_stream(spark, args, link_queue.start_link_queue)


@_register_command("stream-ranking", "--tree", *_STREAM_OPTIONS)
def _stream_ranking(spark: SparkSession, args: Namespace) -> Snapshot:
    """Maintain a ranking of projects by fix link count in a dedicated store."""
    store = Store(spark, args.store)
    if project_ranking.PROJECT_RANKING not in store.snapshot():
        project_ranking.create_project_ranking(store, _read_tree(spark, args))
    return _run_stream(spark, args, project_ranking.start_project_ranking)


@_register_command("report", "--store", "--tree", "--output")
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the statistical report and print its summary metrics."""
    paths_df = _read_tree(spark, args, read_folder=list_json_files)
    return write_report(
        _load_tables(spark, args), paths_df, Store(spark, args.output)
    ).read(HEADLINES)


@_register_command("analyze", "--store", "--save-to", choices=list(ANALYSES))
def _analyze(spark: SparkSession, args: Namespace) -> Snapshot | DataFrame:
    """Run the named analysis on a store."""
    return _publish_if_requested(ANALYSES[args.name](_load_tables(spark, args)), args)


@_register_command("lead-times", "--store", "--commit-text", "--fetch-into", "--output")
def _lead_times(spark: SparkSession, args: Namespace) -> Snapshot:
    """Compute the lead time from fix to publication for each CVE, using previously fetched commit texts."""
    _validate_commit_text_args(args)
    texts_df = (
        spark.read.parquet(args.commit_text)
        if args.commit_text
        else _open_fetch_cache(spark, args).read(COMMIT_TEXT)
    )
    return _publish(
        timing.fix_lead_times(Store(spark, args.store).read(CVE), texts_df),
        args.output,
        "fix_lead_times",
    )


@_register_command(
    "learn", "--store", "--output", "--model", "--save-model", choices=list(MODELS)
)
def _learn(spark: SparkSession, args: Namespace) -> Snapshot:
    """Train a model on a store or apply a saved one, publish its predictions and print its test metrics."""
    result = MODELS[args.name](
        _load_tables(spark, args), load_model(spark, args.model) if args.model else None
    )
    if args.save_model:
        if result.model is None:
            raise SystemExit(f"{args.name} had no rows to learn from")
        save_model(result.model, args.save_model)
    return result.publish(Store(spark, args.output), args.name)


@_register_command("query", "--data", "--save-to", choices=list(all_queries()))
def _query(spark: SparkSession, args: Namespace) -> Snapshot | DataFrame:
    """Run a predefined query on a directory of input tables."""
    return _publish_if_requested(all_queries()[args.name](spark, args.data), args)


@_register_command("fix-pairs", "--store", "--languages", "--output")
def _fix_pairs(spark: SparkSession, args: Namespace) -> Snapshot:
    """Publish the vulnerable and fixed code of every hunk in the given languages."""
    return _publish(
        fixes.fix_pairs(_load_tables(spark, args).hunks, args.languages),
        args.output,
        combine.FIX_PAIRS,
    )


@_register_command("export-pairs", "--store", "--output")
def _export_pairs(spark: SparkSession, args: Namespace) -> Snapshot:
    """Publish every before/after code pair with its CVE, partitioned by language."""
    return exports.export_fix_pairs(
        _load_tables(spark, args), Store(spark, args.output)
    )


@_register_command("export-diffs", "--store", "--output")
def _export_diffs(spark: SparkSession, args: Namespace) -> Snapshot:
    """Publish the full diff of each stored commit with its CVEs, flagging malformed diffs."""
    return exports.export_commit_diffs(
        _load_tables(spark, args), Store(spark, args.output)
    )


@_register_command("index-products", "--tree", "--store")
def _index_products(spark: SparkSession, args: Namespace) -> Snapshot:
    """Publish an index that maps products and versions to their CVEs and fix commits."""
    return products.build_product_index(
        Store(spark, args.store), _read_tree(spark, args)
    )


@_register_command("product-fixes", "--store", "--product", "--vendor")
def _product_fixes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print the affected versions, CVEs and fix commits of an indexed product."""
    return products.find_product_fixes(
        Store(spark, args.store).read(PRODUCT_INDEX), args.product, args.vendor
    )


@_register_command("export-text", "--store", "--table", "--output")
def _export_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export a core table as CSV that round-trips losslessly."""
    df = _load_tables(spark, args).by_name()[args.table]
    return get_table_shapes({args.table: exports.export_as_text(df, args.output)})


@_register_command("import-text", "--flat-cve", "--store")
def _import_text(spark: SparkSession, args: Namespace) -> Snapshot:
    """Cast an all-string cve table to the typed schema and rebuild its commit links."""
    flat_df = spark.read.schema(INPUT_SCHEMAS["flat_cve"]).parquet(args.flat_cve)
    draft = Store(spark, args.store).draft()
    draft.replace(CVE, text_tables.cast_flat_cves(flat_df))
    draft.replace(REPOSITORY, extract_commit_links(draft.read(CVE)))
    return draft.publish(**draft.shapes(CVE, REPOSITORY))


@_register_command("upsert", "--changes", "--store")
def _upsert(spark: SparkSession, args: Namespace) -> Snapshot:
    """Upsert changed records into the cve table by CVE id, leaving the other tables unchanged."""
    return maintenance.upsert_cves(Store(spark, args.store), _read_changes(spark, args))


@_register_command("adopt", "--data", "--store")
def _import_plain_tables(spark: SparkSession, args: Namespace) -> Snapshot:
    """Import the four plain stored_*.parquet tables into a store to enable upserts and deletes."""
    tables = load_collection(spark, args.data, declared=False)
    return maintenance.import_tables(tables.by_name(), Store(spark, args.store))


@_register_command("withdraw", "--ids", "--store")
def _delete_cves(spark: SparkSession, args: Namespace) -> Snapshot:
    """Delete CVEs, their links and any of their commits that no other CVE references."""
    return withdraw_cves(Store(spark, args.store), _lines(spark, args.ids, "cve_id"))


@_register_command("settle", "--store")
def _purge_deleted_rows(spark: SparkSession, args: Namespace) -> Snapshot:
    """Purge superseded and deleted rows, rewriting only the files that contain them."""
    return maintenance.compact_store(Store(spark, args.store))


@_register_command("reconcile", "--store", *_COMMIT_TEXT_OPTIONS)
def _reconcile(spark: SparkSession, args: Namespace) -> Snapshot:
    """Reconcile the derived tables with the cve table, writing only the keys that differ."""
    return reconcile(Store(spark, args.store), _build_commit_text_loader(spark, args))


@_register_command("compact", "--store", "--output")
def _compact(spark: SparkSession, args: Namespace) -> Snapshot:
    """Publish the core tables with duplicate and orphaned rows removed."""
    snapshot = Store(spark, args.store).snapshot()
    extra_tables = {
        name: snapshot.read(name) for name in snapshot.tables if name not in CORE_TABLES
    }
    return maintenance.compact(
        _load_tables(spark, args), Store(spark, args.output), **extra_tables
    )


@_register_command("merge", "--old-store", "--store", "--output")
def _merge(spark: SparkSession, args: Namespace) -> Snapshot:
    """Publish a store merged with the CVEs and commits that exist only in an older store."""
    old_tables = _load_tables(spark, Namespace(store=args.old_store))
    return combine.merge_collections(
        old_tables, _load_tables(spark, args), Store(spark, args.output)
    )


@_register_command("extract", "--store", "--languages", "--output")
def _extract(spark: SparkSession, args: Namespace) -> Snapshot:
    """Publish a self-contained store of the fixes in the given languages."""
    return combine.extract_languages(
        _load_tables(spark, args), args.languages, Store(spark, args.output)
    )


@_register_command("history", "--tree", "--changes", "--store")
def _history(spark: SparkSession, args: Namespace) -> Snapshot:
    """Publish the version history of every record from a checkout and its subsequent changes."""
    return history.build_history(
        Store(spark, args.store), _read_tree(spark, args), _read_changes(spark, args)
    )


@_register_command("tree-at", "--store", "--seq", "--output")
def _export_tree_as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the records as of a change sequence number to a table that the collect command can read."""
    history.tree_at(
        Store(spark, args.store).read(history.HISTORY), args.seq
    ).write.parquet(args.output)
    return get_table_shapes({args.output: spark.read.parquet(args.output)})


@_register_command("drop-empty-columns", "--store", "--output")
def _drop_empty_columns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the core tables with all-null columns dropped."""
    snapshot = maintenance.drop_empty_columns(
        _load_tables(spark, args).by_name(), Store(spark, args.output)
    )
    return snapshot.read(maintenance.COLUMN_USE).filter("NOT kept")


@_register_command("tables", "--store")
def _list_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print the row and column counts of every table in a store."""
    snapshot = Store(spark, args.store).snapshot()
    tables = {name: snapshot.read(name) for name in snapshot.tables}
    return get_table_shapes(tables or _load_tables(spark, args).by_name())


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_tree(
    spark: SparkSession, args: Namespace, read_folder: Callable = read_json_tree
) -> DataFrame:
    if _is_parquet_path(args.tree):
        return repartition_if_needed(spark.read.schema(TREE_SCHEMA).parquet(args.tree))
    return read_folder(spark, args.tree)


def _lines(spark: SparkSession, path: str, column_name: str) -> DataFrame:
    return spark.read.text(path).toDF(column_name)


def _read_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(CHANGE_FEED_SCHEMA).parquet(args.changes)


def _load_tables(spark: SparkSession, args: Namespace) -> Collection:
    """Load a store's latest snapshot, falling back to the ``stored_*.parquet`` tables of a plain directory."""
    snapshot = Store(spark, args.store).snapshot()
    return (
        snapshot.collection()
        if snapshot.version
        else load_collection(spark, args.store, declared=False)
    )


def _build_response_source(spark: SparkSession, args: Namespace) -> ResponseSource:
    if args.responses:
        return RecordedResponses(
            spark.read.schema(INPUT_SCHEMAS["http_responses"]).parquet(args.responses)
        )
    rate_limit_options = {
        "requests_per_second": args.requests_per_second,
        "patience_seconds": args.patience,
    }
    return LiveResponses(args.hosts, args.max_concurrent, **rate_limit_options)


def _validate_commit_text_args(args: Namespace) -> None:
    if bool(args.commit_text) == bool(args.fetch_into):
        raise SystemExit("give either --commit-text or --fetch-into")


def _open_fetch_cache(spark: SparkSession, args: Namespace) -> Store:
    if args.fetch_into.rstrip("/") == args.store.rstrip("/"):
        raise SystemExit("--fetch-into must be another folder than --store")
    return Store(spark, args.fetch_into)


def _build_commit_text_loader(
    spark: SparkSession, args: Namespace
) -> fetch.CommitTextProvider:
    _validate_commit_text_args(args)
    if args.fetch_into:
        return fetch.make_fetching_text_provider(
            _open_fetch_cache(spark, args),
            _build_response_source(spark, args),
            args.waves,
        )
    # Refresh the file listing on every lookup so that a running stream picks up newly added commit texts.
    reader = spark.read.schema(COMMIT_TEXT_SCHEMA)
    return lambda urls: fetch.make_table_text_provider(
        repartition_if_needed(reader.parquet(args.commit_text))
    )(urls)


def _run_stream(
    spark: SparkSession,
    args: Namespace,
    start_query: Callable,
    schema: str = CHANGE_FEED_SCHEMA,
    **kwargs,
) -> Snapshot:
    store = Store(spark, args.store)
    feed_df = read_feed(spark, args.feed, schema, args.max_batch_bytes)
    start_query(
        feed_df, store, args.checkpoint, interval=args.interval, **kwargs
    ).awaitTermination()
    return store.snapshot()


def _publish_if_requested(df: DataFrame, args: Namespace) -> Snapshot | DataFrame:
    return _publish(df, args.save_to, args.name) if args.save_to else df


def _publish(df: DataFrame, store_path: str, table_name: str) -> Snapshot:
    store = Store(df.sparkSession, store_path)
    save_table(store, table_name, df)
    return store.snapshot()
