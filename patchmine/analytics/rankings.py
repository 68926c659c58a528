"""Top-k rankings of CWEs, languages and projects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    substring_index,
)

from patchmine.functions.identifiers import cwe_ids, id_year
from patchmine.operators.citations import commit_hunk_counts, counted_files
from patchmine.operators.ranking import (
    percent,
    top_k,
    top_k_per_group,
    with_percent_of_total,
)
from patchmine.schemas import Collection

LANGUAGE_COLUMN = "programming_language"


def top_cwe_lists(cves: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent complete CWE lists. Null lists are ranked under the label ``None``."""
    cwe_list = coalesce(array_join("problem_types", ","), lit("None"))
    return _top_k_by_count(
        cves.select(cwe_list.alias("cwe_list")), "cwe_list", "cves", k
    )


def top_cwes(cves: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` individual CWEs by CVE count."""
    return _top_k_by_count(
        cves.select(explode(cwe_ids("problem_types")).alias("cwe_id")),
        "cwe_id",
        "cves",
        k,
    )


def top_cwes_per_year(cves: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` CWEs per CVE id year, with their percentage of that year's CVEs that have a CWE."""
    exploded = cves.select(
        id_year("cve_id").alias("id_year"),
        posexplode(cwe_ids("problem_types")).alias("place", "cwe_id"),
    )
    # Each CVE has exactly one row at position 0, so summing those rows counts CVEs without a second pass.
    counts = (
        exploded.filter(col("id_year").isNotNull())
        .groupBy("id_year", "cwe_id")
        .agg(count("*").alias("cves"), count_if(col("place") == 0).alias("firsts"))
    )
    shares = counts.withColumn(
        "percent", percent("cves", F.sum("firsts").over(Window.partitionBy("id_year")))
    )
    return top_k_per_group(shares.drop("firsts"), "id_year", "cves", "cwe_id", k)


def top_patch_languages(patches: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` languages by changed file count, including ``Unknown``."""
    return _top_k_by_count(patches, LANGUAGE_COLUMN, "files", k)


def top_hunk_languages(hunks: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` languages by hunk count, with each one's percentage of the top-k total."""
    return with_percent_of_total(
        _top_k_by_count(hunks, LANGUAGE_COLUMN, "hunks", k), "hunks"
    )


def top_cited_patch_languages(tables: Collection, k: int = 10) -> DataFrame:
    """Like ``top_patch_languages``, but weight each file by the number of CVEs that cite its commit."""
    files = counted_files(
        tables.patches.select("url", "file_pos", "file_id", LANGUAGE_COLUMN)
    )
    per_commit = files.groupBy("url", LANGUAGE_COLUMN).agg(count("*").alias("files"))
    return top_k(
        _weight_by_cve_count(tables.repository, per_commit, "files"),
        "files",
        LANGUAGE_COLUMN,
        k,
    )


def top_cited_hunk_languages(tables: Collection, k: int = 10) -> DataFrame:
    """Like ``top_hunk_languages``, but weight each hunk by the number of CVEs that cite its commit."""
    counts = _weight_by_cve_count(
        tables.repository, commit_hunk_counts(tables, LANGUAGE_COLUMN), "hunks"
    )
    return with_percent_of_total(top_k(counts, "hunks", LANGUAGE_COLUMN, k), "hunks")


def top_repositories(repository: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` projects by link count, grouped by full URL. Short names are derived after ranking."""
    return with_percent_of_total(
        _top_k_by_count(repository, "repo", "links", k), "links"
    ).select(
        "rank",
        "repo",
        substring_index("repo", "/", -2).alias("owner_name"),
        substring_index("repo", "/", -1).alias("short_name"),
        "links",
        "percent",
    )


def top_repositories_with_cves(repository: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` projects by link count, with their distinct CVE counts."""
    counts = repository.groupBy("repo").agg(
        count("*").alias("links"), count_distinct("cve_id").alias("cves")
    )
    return with_percent_of_total(top_k(counts, "links", "repo", k), "links")


def _top_k_by_count(df: DataFrame, key_col: str, count_col: str, k: int) -> DataFrame:
    return top_k(
        df.groupBy(key_col).agg(count("*").alias(count_col)), count_col, key_col, k
    )


def _weight_by_cve_count(
    repository: DataFrame, per_commit: DataFrame, measure: str
) -> DataFrame:
    """Sum ``measure`` per language, multiplying by each commit's citing CVE count to avoid join fan-out."""
    cve_counts = repository.groupBy("url").agg(count_distinct("cve_id").alias("cves"))
    weighted = per_commit.join(cve_counts, "url")
    return weighted.groupBy(LANGUAGE_COLUMN).agg(
        F.sum(col(measure) * col("cves")).alias(measure)
    )
