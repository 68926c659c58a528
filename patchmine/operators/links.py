"""Extract CVE-to-commit links from the references of CVE rows."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from patchmine.functions import urls
from patchmine.functions.identifiers import is_hex_hash
from patchmine.operators.frames import with_pushdown_barrier, first_per_key

LINK_KEY = ("cve_id", "commit_hash")
LINK_COLUMNS = (*LINK_KEY, "reference_url", "ref_pos", "vcs", "repo", "url")


def split_references(
    cves: DataFrame, *passthrough_cols: str, strict: bool = False
) -> DataFrame:
    """Explode ``reference_urls`` into one row per URL, with nullable ``vcs``, ``repo`` and ``commit_hash``.

    ``passthrough_cols`` names the columns to keep in addition to ``cve_id``.
    """
    # Use an outer generator: for a plain one, Catalyst infers a filter that evaluates the array again.
    exploded = cves.selectExpr(
        *passthrough_cols,
        "cve_id",
        "posexplode_outer(reference_urls) AS (ref_pos, reference_url)"
    )
    references = exploded.filter("ref_pos IS NOT NULL")
    parsed = with_pushdown_barrier(
        references,
        authority=urls.authority("reference_url"),
        segments=urls.path_segments("reference_url"),
    )
    return parsed.withColumns(_link_columns(strict)).drop("authority", "segments")


def extract_commit_citations(
    cves: DataFrame, *passthrough_cols: str, strict: bool = False
) -> DataFrame:
    """Return the references that point to a commit, including duplicates."""
    return split_references(cves, *passthrough_cols, strict=strict).filter(
        "commit_hash IS NOT NULL"
    )


def dedupe_citations(citations: DataFrame, *order_cols: str) -> DataFrame:
    """Keep the first citation per CVE and commit hash, ordered by ``order_cols`` then position, and add ``url``."""
    deduped = first_per_key(
        citations, LINK_KEY, [*order_cols, "ref_pos", "reference_url"]
    )
    return deduped.withColumn("url", urls.strip_query_and_fragment("reference_url"))


def extract_commit_links(cves: DataFrame) -> DataFrame:
    """Return one link per CVE and commit hash. If an id appears under several paths, prefer the smallest path."""
    order_cols = ["path"] if "path" in cves.columns else []
    return dedupe_citations(
        extract_commit_citations(cves, *order_cols), *order_cols
    ).select(*LINK_COLUMNS)


def extract_strict_links(
    cves: DataFrame, allowed_hosts: Sequence[str] = urls.CODE_HOST_DOMAINS
) -> DataFrame:
    """Return the links that are safe to fetch: those with an allowed host, a commit path and a hexadecimal hash."""
    citations = extract_commit_citations(cves, "path", strict=True)
    safe_citations = citations.filter(
        urls.authority("reference_url").isin(*allowed_hosts)
        & is_hex_hash("commit_hash")
    )
    return dedupe_citations(safe_citations, "path").select(*LINK_COLUMNS)


def dedupe_links(repository: DataFrame) -> DataFrame:
    """Deduplicate stored links by CVE and commit hash, adding each key's original row count as ``copies``."""
    order_cols = ["ref_pos", "reference_url", "url", "repo", "vcs"]
    return first_per_key(repository, LINK_KEY, order_cols, count("*").alias("copies"))


def link_changes(old_cves: DataFrame, new_cves: DataFrame) -> DataFrame:
    """Compare two cve tables and return the links that were ``added``, ``removed`` or ``rewritten`` to another URL."""
    combined = old_cves.withColumn("is_new", lit(False)).unionByName(
        new_cves.withColumn("is_new", lit(True))
    )
    citation = struct("path", "ref_pos", "reference_url")
    reference_pairs = (
        extract_commit_citations(combined, "is_new", "path")
        .groupBy(*LINK_KEY)
        .agg(
            F.min(when(~col("is_new"), citation))["reference_url"].alias(
                "old_reference"
            ),
            F.min(when(col("is_new"), citation))["reference_url"].alias(
                "new_reference"
            ),
        )
    )
    old = col("old_reference")
    new = col("new_reference")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("rewritten")
    )
    return reference_pairs.filter(~old.eqNullSafe(new)).select(
        *LINK_KEY, change_type.alias("change_type"), old, new
    )


@cache
def _link_columns(strict: bool) -> dict[str, Column]:
    authority = col("authority")
    segments = col("segments")
    vcs = urls.vcs_name(authority)
    return {
        "vcs": vcs,
        "repo": when(
            vcs.isNotNull(), urls.project_url("reference_url", authority, segments)
        ),
        "commit_hash": urls.commit_hash(vcs, segments, strict),
    }
