"""Cluster CVEs and projects into connected components based on shared fix commits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lower, when

from patchmine.functions.identifiers import is_hex_hash
from patchmine.operators.components import connected_components_by_group
from patchmine.operators.skew import salted_join
from patchmine.sources.scratch import Scratch


def cve_fix_clusters(repository: DataFrame) -> DataFrame:
    """Return each CVE with its cluster's id (the minimum CVE id), CVE count and distinct commit count."""
    links = _with_normalized_hash(repository, min_digits=7)
    return _summarize_components(links, "cve_id", "commit").toDF(
        "cve_id", "cluster_id", "cluster_cves", "cluster_commits"
    )


def repository_families(repository: DataFrame) -> DataFrame:
    """Return each project with the id (minimum URL), project count and CVE count of its family of forks and mirrors.

    Projects are matched on full hashes only, since abbreviated hashes collide across unrelated histories.
    """
    links = _with_normalized_hash(repository, min_digits=40)
    return _summarize_components(links, "repo", "cve_id").toDF(
        "repo", "family_id", "family_repos", "family_cves"
    )


def _with_normalized_hash(repository: DataFrame, min_digits: int) -> DataFrame:
    return repository.withColumn(
        "commit", when(is_hex_hash("commit_hash", min_digits), lower("commit_hash"))
    )


def _summarize_components(links: DataFrame, node_col: str, count_col: str) -> DataFrame:
    """Return each node with its component's minimum node, node count and distinct count of ``count_col``."""
    components = connected_components_by_group(
        links.filter(col("commit").isNotNull()), node_col, "commit"
    )
    labelled = Scratch(links.sparkSession).stage(
        links.join(components, node_col, "left").select(
            node_col, count_col, coalesce("component", node_col).alias("component")
        )
    )
    component_stats = labelled.groupBy("component").agg(
        F.min(node_col), count_distinct(node_col), count_distinct(count_col)
    )
    members = labelled.select(node_col, "component").distinct()
    return salted_join(members, component_stats, "component").drop("component")
