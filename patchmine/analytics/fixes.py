"""Fix statistics by commit, CVE, CWE, severity and project."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    when,
)

from patchmine.functions import diff_text
from patchmine.functions.identifiers import cwe_ids, id_year
from patchmine.operators import distributions
from patchmine.operators.citations import (
    count_citing_cves,
    commit_hunk_counts,
    dedupe_cves_by_id,
    aggregate_file_totals,
    join_citations,
)
from patchmine.operators.fields import with_metric_scores
from patchmine.operators.ranking import label_with_max_weight, percent, top_k_per_group
from patchmine.schemas import Collection
from patchmine.sources.scratch import Scratch

LANGUAGE_COLUMN = "programming_language"

_LINE_COUNT_COLUMNS = ("hunks", "lines_added", "lines_removed")


def fix_pairs(hunks: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return the vulnerable and fixed code for each hunk in the given languages."""
    return hunks.filter(col(LANGUAGE_COLUMN).isin(list(languages))).select(
        "file_id", "hunk_pos", "code_before", "code_after"
    )


def commit_change_sizes(files: DataFrame) -> DataFrame:
    """Aggregate ``changed_files`` per commit: file counts by change type, hunk and line counts, and main language."""

    def count_lines(marker: str) -> Column:
        return diff_text.marked_line_count(concat_ws("", "hunk_sections"), marker)

    is_created = col("source_file") == diff_text.NO_FILE
    is_deleted = col("target_file") == diff_text.NO_FILE
    path_changed = diff_text.strip_side_prefix(
        "source_file"
    ) != diff_text.strip_side_prefix("target_file")
    per_language = files.groupBy("url", LANGUAGE_COLUMN).agg(
        count("*").alias("files"),
        count_if(is_created).alias("created"),
        count_if(is_deleted).alias("deleted"),
        count_if(~is_created & ~is_deleted & path_changed).alias("renamed"),
        count_if("is_binary_file").alias("binary_files"),
        F.sum(array_size("hunk_sections")).alias("hunks"),
        F.sum(count_lines(diff_text.ADDED)).alias("lines_added"),
        F.sum(count_lines(diff_text.REMOVED)).alias("lines_removed"),
    )
    changed_lines = when(col("hunks") > 0, col("lines_added") + col("lines_removed"))
    return per_language.groupBy("url").agg(
        *_sum_columns(*per_language.columns[2:]),
        label_with_max_weight(LANGUAGE_COLUMN, changed_lines).alias("main_language"),
    )


def cve_fix_sizes(tables: Collection) -> DataFrame:
    """Return commit, file, hunk and line counts and languages per stored CVE. Counts are zero if it has no hunks."""
    sizes = dedupe_cves_by_id(tables.cve).join(
        _hunk_sizes_per_cve(tables), "cve_id", "left"
    )
    return sizes.fillna(0).withColumn("languages", coalesce("languages", array()))


def fix_size_by_severity(tables: Collection) -> DataFrame:
    """Compute the mean, median, 95th percentile and maximum of changed lines per CVE, by CVSS 3.1 severity."""
    severities = with_metric_scores(dedupe_cves_by_id(tables.cve, "metrics")).select(
        "cve_id", coalesce("severity_v3_1", lit("unrated")).alias("severity")
    )
    sizes = _hunk_sizes_per_cve(tables).withColumn(
        "lines", col("lines_added") + col("lines_removed")
    )
    frequencies = distributions.build_frequency_table(
        sizes.join(severities, "cve_id"), "lines", "severity"
    )
    return frequencies.groupBy("severity").agg(
        F.sum(distributions.FREQUENCY).alias("cves"),
        distributions.mean("lines").alias("mean_lines"),
        distributions.quantile("lines", 0.5).alias("median_lines"),
        distributions.quantile("lines", 0.95).alias("p95_lines"),
        F.max("lines").alias("max_lines"),
    )


def cwe_language_matrix(tables: Collection) -> DataFrame:
    """Count CVEs and hunks per CWE and language, with each language's percentage of the CWE's hunks."""
    cited_commits = join_citations(
        tables.repository, commit_hunk_counts(tables, LANGUAGE_COLUMN)
    )
    per_cve = cited_commits.groupBy("cve_id", LANGUAGE_COLUMN).agg(
        *_sum_columns("hunks")
    )
    cves = dedupe_cves_by_id(tables.cve, "problem_types")
    cve_cwes = cves.select("cve_id", explode(cwe_ids("problem_types")).alias("cwe_id"))
    counts = (
        per_cve.join(cve_cwes, "cve_id")
        .groupBy("cwe_id", LANGUAGE_COLUMN)
        .agg(count("*").alias("cves"), *_sum_columns("hunks"))
    )
    return counts.withColumn(
        "percent", percent("hunks", F.sum("hunks").over(Window.partitionBy("cwe_id")))
    )


def repository_profiles(tables: Collection) -> DataFrame:
    """Return each project's CVE, fix commit and hunk counts, year range and main language."""
    year = id_year("cve_id")
    link_stats = tables.repository.groupBy("repo").agg(
        count_distinct("cve_id").alias("cves"),
        count_distinct("url").alias("commits"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )
    hunk_stats = (
        join_citations(
            tables.repository, commit_hunk_counts(tables, LANGUAGE_COLUMN), by="repo"
        )
        .groupBy("repo", LANGUAGE_COLUMN)
        .agg(F.sum("hunks").alias("in_language"))
        .groupBy("repo")
        .agg(
            F.sum("in_language").alias("hunks"),
            label_with_max_weight(LANGUAGE_COLUMN, col("in_language")).alias(
                "main_language"
            ),
        )
    )
    return link_stats.join(hunk_stats, "repo", "left").fillna({"hunks": 0})


def most_fixed_files(tables: Collection, k: int = 10) -> DataFrame:
    """Return the top ``k`` file paths per project, ranked by the number of CVEs whose fixes touch them."""
    path_hunk_counts = Scratch(tables.hunks.sparkSession).stage(
        commit_hunk_counts(tables, "file_path")
    )
    grouped_by_path = join_citations(
        tables.repository, path_hunk_counts, by="repo"
    ).groupBy("repo", "file_path")
    counts = count_citing_cves(
        tables.repository, "repo", path_hunk_counts.drop("hunks")
    ).join(
        grouped_by_path.agg(count("*").alias("commits"), *_sum_columns("hunks")),
        ["repo", "file_path"],
    )
    return top_k_per_group(counts, "repo", "cves", "file_path", k)


def _hunk_sizes_per_cve(tables: Collection) -> DataFrame:
    """Compute the ``cve_fix_sizes`` metrics for linked CVEs that have hunks."""
    per_commit = (
        aggregate_file_totals(tables, LANGUAGE_COLUMN)
        .groupBy("url")
        .agg(
            lit(1).alias("commits"),
            count_distinct("file_id").alias("files"),
            *_sum_columns(*_LINE_COUNT_COLUMNS),
            sort_array(collect_set(LANGUAGE_COLUMN)).alias("languages"),
        )
    )
    # Explode to keep each CVE's aggregation state to a set of languages; sum only position 0 to avoid double counting.
    exploded = join_citations(tables.repository, per_commit).select(
        "*", posexplode("languages").alias("place", LANGUAGE_COLUMN)
    )
    totals = [
        F.sum(when(col("place") == 0, col(name))).alias(name)
        for name in ("commits", "files", *_LINE_COUNT_COLUMNS)
    ]
    return exploded.groupBy("cve_id").agg(
        *totals, sort_array(collect_set(LANGUAGE_COLUMN)).alias("languages")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
