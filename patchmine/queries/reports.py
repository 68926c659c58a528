"""Rankings and yearly trends for the stored tables, and the report that combines them."""

from pyspark.sql import DataFrame, SparkSession

from patchmine.analytics import overview, rankings, sketches, trends
from patchmine.plans.report import HEADLINES, write_report
from patchmine.queries.workspace import create_temp_store
from patchmine.sources.tables import load_collection, load_table


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables and return the summary metrics."""
    tables = load_collection(spark, data_dir, declared=False)
    return write_report(
        tables, load_table(spark, data_dir, "raw_cve"), create_temp_store(spark)
    ).read(HEADLINES)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored CVE count as a percentage of all CVEs in the raw snapshot."""
    return overview.coverage(
        load_table(spark, data_dir, "raw_cve"),
        load_table(spark, data_dir, "stored_cve"),
    )


def top_cwe_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent CWE lists."""
    return rankings.top_cwe_lists(load_table(spark, data_dir, "stored_cve"))


def top_cwes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten individual CWEs by CVE count."""
    return rankings.top_cwes(load_table(spark, data_dir, "stored_cve"))


def top_cwes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent CWEs for each CVE ID year."""
    return rankings.top_cwes_per_year(load_table(spark, data_dir, "stored_cve"))


def top_patch_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten languages by changed file count."""
    return rankings.top_patch_languages(load_table(spark, data_dir, "stored_patches"))


def top_hunk_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten languages by hunk count, each with its percentage of the top-ten total."""
    return rankings.top_hunk_languages(load_table(spark, data_dir, "stored_hunks"))


def top_cited_patch_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten languages by changed file count, counting each file once per referencing CVE."""
    return rankings.top_cited_patch_languages(load_collection(spark, data_dir))


def top_cited_hunk_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten languages by hunk count, counting each hunk once per referencing CVE."""
    return rankings.top_cited_hunk_languages(load_collection(spark, data_dir))


def top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by stored link count, with short names and percentages."""
    return rankings.top_repositories(load_table(spark, data_dir, "stored_repository"))


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly CVE counts for the raw snapshot and the stored table."""
    return trends.yearly_report(
        load_table(spark, data_dir, "raw_cve"),
        load_table(spark, data_dir, "stored_cve"),
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the total yearly CVE count on the zero-based year index."""
    return trends.yearly_trend(yearly_report(spark, data_dir))


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate linear regressions of the total and included CVE counts on the calendar year."""
    return trends.series_trends(yearly_report(spark, data_dir))


def language_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly percentage of fixed CVEs whose patches touch each language."""
    commit_links = load_table(spark, data_dir, "stored_repository")
    return trends.language_share_by_year(
        commit_links, load_table(spark, data_dir, "stored_patches")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of repositories, CVEs and commits, per code host and overall."""
    return sketches.distinct_counts(load_table(spark, data_dir, "stored_repository"))
