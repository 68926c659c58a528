"""Queries on the links between CVEs and commits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patchmine.analytics import clusters, rankings
from patchmine.functions.urls import CODE_HOST_DOMAINS
from patchmine.operators import links
from patchmine.operators.records import parse_cve_table
from patchmine.operators.text_tables import cast_flat_cves
from patchmine.plans import products
from patchmine.queries.workspace import create_temp_store, save_and_reload
from patchmine.schemas import PRODUCT_INDEX, REPOSITORY
from patchmine.sources.tables import load_for_parsing, load_table

# Anonymised records refer to code hosts under the reserved ``.example`` top-level domain.
ANONYMISED_HOSTS = tuple(f"{domain}.example" for domain in CODE_HOST_DOMAINS)


def split_reference_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each reference into code host, repository and commit hash, for CVEs that mention a commit URL."""
    return links.split_references(_load_cves(spark, data_dir), "path")


def build_repository_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table that links each CVE to the commits it references."""
    return save_and_reload(
        REPOSITORY, links.extract_commit_links(_load_cves(spark, data_dir))
    )


def strict_commit_links(
    spark: SparkSession, data_dir: str, allowed_hosts: Sequence[str] = ANONYMISED_HOSTS
) -> DataFrame:
    """Return the links that are safe to fetch: those with an allowed host, a commit path and a valid hash."""
    return links.extract_strict_links(_load_cves(spark, data_dir), allowed_hosts).drop(
        "reference_url"
    )


def relink_text_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the repository table from a cve table whose reference lists are serialized as strings."""
    return save_and_reload(
        REPOSITORY,
        links.extract_commit_links(
            cast_flat_cves(load_for_parsing(spark, data_dir, "flat_cve"))
        ),
    )


def dedupe_stored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored links without the duplicates introduced by append-only refreshes."""
    return links.dedupe_links(load_table(spark, data_dir, "stored_repository")).select(
        *links.LINK_COLUMNS, "copies"
    )


def build_product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index that maps each vendor, product and version to its CVEs and fix commits."""
    raw_cves = load_for_parsing(spark, data_dir, "raw_cve")
    return products.build_product_index(create_temp_store(spark), raw_cves).read(
        PRODUCT_INDEX
    )


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added, removed or rewritten between the previous and current snapshots."""
    return links.link_changes(
        _load_cves(spark, data_dir, "raw_cve_prev"), _load_cves(spark, data_dir)
    )


def top_repositories_from_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by fix link count, computed directly from the raw records."""
    return rankings.top_repositories_with_cves(
        links.extract_commit_links(_load_cves(spark, data_dir))
    )


def cve_fix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored CVEs into connected components based on shared fix commits."""
    return clusters.cve_fix_clusters(load_table(spark, data_dir, "stored_repository"))


def repository_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group forks and mirrors into repository families based on shared commits."""
    return clusters.repository_families(
        load_table(spark, data_dir, "stored_repository")
    )


def _load_cves(
    spark: SparkSession, data_dir: str, table_name: str = "raw_cve"
) -> DataFrame:
    return parse_cve_table(load_for_parsing(spark, data_dir, table_name))
