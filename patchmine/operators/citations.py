"""Skew-aware joins between links, files and hunks.

A single commit may be cited by a third of all CVEs, or contain a third of all files. Hunks are therefore pre-aggregated
per commit before joining to links where possible, and the join on ``url`` salts hot keys on whichever side is large.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    xxhash64,
)

from patchmine.operators.frames import count_by_source, first_per_key
from patchmine.operators.skew import (
    two_sided_salted_join,
    compute_salt_grids,
    hot_keys,
    salted_join,
)
from patchmine.schemas import Collection
from patchmine.sources.scratch import Scratch


def dedupe_cves_by_id(cves: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``cve_id``. A collected table can hold an ID under several paths; keep the smallest path."""
    if "path" not in cves.columns:
        return cves.select("cve_id", *columns)
    return first_per_key(
        cves.select("cve_id", "path", *columns), ["cve_id"], ["path"]
    ).drop("path")


def counted_files(patches: DataFrame) -> DataFrame:
    """Deduplicate by ``url`` and ``file_pos``, keeping the smallest ``file_id`` if a commit was stored repeatedly."""
    return first_per_key(patches, ["url", "file_pos"], ["file_id"])


def join_citations(
    repository: DataFrame, per_url: DataFrame, by: str = "cve_id"
) -> DataFrame:
    """Join each row of ``per_url`` to every distinct value of ``by`` that links to its URL."""
    links = repository.select(by, "url").distinct()
    return salted_join(links, per_url, "url", hot=hot_keys(repository, "url"))


def get_cited_files(tables: Collection) -> DataFrame:
    """Return one row per deduplicated file and CVE citing its commit, with the commit's URL and message."""
    files = counted_files(
        tables.patches.select("url", "file_pos", "file_id", "message")
    )
    links = tables.repository.select("cve_id", "url").distinct()
    return two_sided_salted_join(
        links,
        files,
        "url",
        compute_salt_grids(tables.repository, tables.patches, "url"),
    )


def count_citing_cves(links: DataFrame, by: str, features: DataFrame) -> DataFrame:
    """Count, per value of ``by`` and feature, the distinct ``cves`` that link to a commit with that feature.

    ``links`` has ``by``, ``cve_id`` and ``url``. ``features`` has distinct rows without nulls, consisting of ``url``
    and the columns that define a feature, such as a path that the commit changes.

    A CVE is counted for all features of its largest commit, plus any features that only its other commits have. For a
    commit with many CVEs and many features, the cost is therefore their sum rather than their product, regardless of
    which smaller commits those CVEs also cite.
    """
    feature_cols = features.drop("url").columns
    weighted_links = _build_weighted_links(links, by, features)
    joined = two_sided_salted_join(weighted_links, features, "url")
    cve_count = F.sum("cves").alias("cves")
    counts = (
        joined.drop("url")
        .distinct()
        .groupBy(by, col("largest").alias("url"), *feature_cols)
        .agg(cve_count)
    )
    return (
        counts.join(features, ["url", *feature_cols], "left_anti")
        .groupBy(by, *feature_cols)
        .agg(cve_count)
    )


def with_hunks(files: DataFrame, hunks: DataFrame, *hunk_columns: str) -> DataFrame:
    """Join file rows to their hunks. Apply this last so the wide hunk rows are shuffled only once.

    Both sides are reshuffled on ``file_id``, so Spark can split skewed partitions on either side.
    """
    return files.join(hunks.select("file_id", "hunk_pos", *hunk_columns), "file_id")


def cve_hunks(tables: Collection) -> DataFrame:
    """Return one row per hunk and CVE citing its commit."""
    detail_cols = ("file_path", "programming_language", "hunk_length")
    hunks = with_hunks(get_cited_files(tables), tables.hunks, *detail_cols)
    return hunks.select(
        "cve_id", "url", "file_id", "file_pos", "hunk_pos", *detail_cols, "message"
    )


def aggregate_file_totals(tables: Collection, by: str) -> DataFrame:
    """Aggregate ``hunks``, ``lines_added`` and ``lines_removed`` per deduplicated file and hunk column ``by``."""
    totals = tables.hunks.groupBy("file_id", by).agg(
        count("*").alias("hunks"),
        F.sum(_array_size_or_zero("added_lines")).alias("lines_added"),
        F.sum(_array_size_or_zero("removed_lines")).alias("lines_removed"),
    )
    return counted_files(tables.patches.select("url", "file_pos", "file_id")).join(
        totals, "file_id"
    )


def commit_hunk_counts(tables: Collection, by: str) -> DataFrame:
    """Count ``hunks`` per ``url`` and hunk column ``by``."""
    return (
        aggregate_file_totals(tables, by)
        .groupBy("url", by)
        .agg(F.sum("hunks").alias("hunks"))
    )


def link_summary(tables: Collection) -> DataFrame:
    """Return each collected link with the counts of ``files`` and ``hunks`` for its URL."""
    counts = count_by_source("url", files=tables.patches, hunks=tables.hunks)
    return salted_join(tables.repository, counts, "url", "left").fillna(
        0, ["files", "hunks"]
    )


def cve_summary(tables: Collection) -> DataFrame:
    """Return each collected CVE row with its ID's counts of ``links``, parsed ``commits``, ``files`` and ``hunks``."""
    totals = (
        link_summary(tables)
        .groupBy("cve_id")
        .agg(
            count("*").alias("links"),
            count_if(col("files") > 0).alias("commits"),
            F.sum("files").alias("files"),
            F.sum("hunks").alias("hunks"),
        )
    )
    count_cols = totals.columns[1:]
    cves = tables.cve.select("path", "cve_id", "date_updated")
    return (
        salted_join(cves, totals, "cve_id", "left")
        .fillna(0, count_cols)
        .select(*cves.columns, *count_cols)
    )


def commit_summary(tables: Collection) -> DataFrame:
    """Return each collected URL with its counts of ``links``, ``files`` and ``hunks`` and smallest citing CVE ID."""
    rows = (
        tables.repository.select("url", "cve_id")
        .unionByName(tables.patches.select("url", "file_pos"), allowMissingColumns=True)
        .unionByName(tables.hunks.select("url", "hunk_pos"), allowMissingColumns=True)
    )
    return rows.groupBy("url").agg(
        count("cve_id").alias("links"),
        count("file_pos").alias("files"),
        count("hunk_pos").alias("hunks"),
        F.min("cve_id").alias("first_cve_id"),
    )


def _build_weighted_links(links: DataFrame, by: str, features: DataFrame) -> DataFrame:
    """Collapse links into groups, each with a representative ``cve_id`` and its CVE count in ``cves``.

    A link with a null ``largest`` represents all CVEs whose largest commit, by feature count, is its ``url``. Every
    other link represents the CVEs that cite the same set of commits, with that set's largest commit in ``largest``.
    """
    scratch = Scratch(links.sparkSession)
    representative_id = F.min("cve_id").alias("cve_id")
    feature_counts = scratch.stage(
        features.groupBy("url").agg(count("*").alias("size"))
    )
    links = links.select(by, "cve_id", "url").join(feature_counts, "url").distinct()
    url_set_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "url")) for seed in range(2))
    ).alias("cited")
    per_cve = links.groupBy(by, "cve_id").agg(
        url_set_hash, F.max(struct("size", "url"))["url"].alias("largest")
    )
    cve_groups = per_cve.groupBy(by, "cited", "largest").agg(
        representative_id, count("*").alias("cves")
    )
    cve_groups = scratch.stage(cve_groups.drop("cited"))
    largest_links = cve_groups.groupBy(by, col("largest").alias("url")).agg(
        representative_id, F.sum("cves").alias("cves")
    )
    other_links = (
        links.drop("size")
        .join(cve_groups, [by, "cve_id"])
        .filter(col("url") != col("largest"))
    )
    return scratch.stage(
        other_links.unionByName(largest_links, allowMissingColumns=True)
    )


def _array_size_or_zero(column: str) -> Column:
    return coalesce(array_size(column), lit(0))
