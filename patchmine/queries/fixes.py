"""Queries that join stored CVEs to their fix commits and code changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from patchmine.analytics import fixes, patterns
from patchmine.operators import citations
from patchmine.operators.frames import count_by_source
from patchmine.plans import combine, exports
from patchmine.queries.workspace import create_temp_store
from patchmine.sources.tables import load_collection, load_table


def fix_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vulnerable and fixed code of each C hunk."""
    return fixes.fix_pairs(load_table(spark, data_dir, "stored_hunks"), ["C"])


def cve_hunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each hunk and each CVE that cites its commit."""
    return citations.cve_hunks(load_collection(spark, data_dir))


def cve_fix_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored CVE's fix size in commits, files, hunks, lines and languages."""
    return fixes.cve_fix_sizes(load_collection(spark, data_dir))


def fix_size_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fix sizes by severity level."""
    return fixes.fix_size_by_severity(load_collection(spark, data_dir))


def cwe_language_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down fixes by CWE and programming language."""
    return fixes.cwe_language_matrix(load_collection(spark, data_dir))


def repository_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each repository's CVEs, years, fix commits, hunks and main language."""
    return fixes.repository_profiles(load_collection(spark, data_dir))


def most_fixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten files in each repository by number of CVEs fixed."""
    return fixes.most_fixed_files(load_collection(spark, data_dir))


def mine_fix_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per CWE, the function call replacements that occur in at least three fix commits."""
    return patterns.replaced_calls(load_collection(spark, data_dir))


def extract_language_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the C and C++ fixes into a new store, and return its commit, file and hunk counts per linked CVE."""
    subset = combine.extract_languages(
        load_collection(spark, data_dir), ["C", "C++"], create_temp_store(spark)
    ).collection()
    hunks = subset.hunks.select("file_id").join(subset.patches, "file_id")
    commit_sizes = citations.join_citations(
        subset.repository, count_by_source("url", files=subset.patches, hunks=hunks)
    )
    totals = commit_sizes.groupBy("cve_id").agg(
        count("*").alias("commits"),
        F.sum("files").alias("files"),
        F.sum("hunks").alias("hunks"),
    )
    cves_with_record = subset.cve.select("cve_id", lit(True).alias("has_record"))
    return cves_with_record.join(totals, "cve_id", "right").fillna(
        {"has_record": False}
    )


def export_cve_fix_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each fix pair with its CVE, partitioned by language, and read the export back."""
    export = exports.export_fix_pairs(
        load_collection(spark, data_dir), create_temp_store(spark)
    )
    return export.read(exports.FIX_PAIRS).select(*exports.FIX_PAIR_COLUMNS)
