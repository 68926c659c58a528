"""Collection size, coverage of the CVE tree, and data integrity checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from patchmine.analytics.trends import yearly_trend
from patchmine.functions.identifiers import id_year, is_json_file
from patchmine.functions.urls import has_commit_url
from patchmine.operators.diffs import validate_commits, summarize_diff_validation
from patchmine.operators.frames import count_by_source, union_batches, union_by_name
from patchmine.operators.links import extract_commit_links
from patchmine.operators.ranking import percent
from patchmine.operators.records import catalog, parse_records
from patchmine.schemas import Collection
from patchmine.sources.scratch import Scratch

FUNNEL_STAGES = ("records", "gated", "linked", "parsed", "with_hunks")


def coverage(tree: DataFrame, cves: DataFrame) -> DataFrame:
    """Return a single row with ``total_cves`` in the tree, ``cve_rows`` in the store, and ``included_percent``."""
    combined = union_batches(
        {"tree": catalog(tree).select("cve_id"), "store": cves.select("cve_id")}
    )
    counts = combined.agg(
        count_if(col("batch") == "tree").alias("total_cves"),
        count_if(col("batch") == "store").alias("cve_rows"),
    )
    return counts.withColumn("included_percent", percent("cve_rows", "total_cves"))


def headline_figures(
    tables: Collection, tree: DataFrame, years: DataFrame
) -> DataFrame:
    """Return ``measure``/``amount`` rows for table shapes, distinct projects and CWE lists, coverage and growth."""

    def count_columns(name: str, table: DataFrame) -> Column:
        return lit(len(table.columns)).alias(f"{name}_columns")

    def summarize_table(name: str, table: DataFrame, *extra_aggs: Column) -> DataFrame:
        return table.agg(
            count("*").alias(f"{name}_rows"), count_columns(name, table), *extra_aggs
        )

    # Wrap in a struct so that a null list counts as a distinct value.
    cwe_list_count = count_distinct(struct("problem_types")).alias("cwe_lists")
    metrics = [
        coverage(tree, tables.cve),
        tables.cve.agg(count_columns("cve", tables.cve), cwe_list_count),
        summarize_table(
            "repository", tables.repository, count_distinct("repo").alias("projects")
        ),
        summarize_table("patch", tables.patches),
        summarize_table("hunk", tables.hunks),
        yearly_trend(years).agg(F.max("slope").alias("yearly_slope")),
    ]
    return _unpivot_aggregates(metrics, "measure", "amount").withColumn(
        "amount", col("amount").cast("double")
    )


def audit(tables: Collection) -> DataFrame:
    """Return ``check_name``/``violations`` rows for referential integrity, duplicates and inconsistent hunk lengths.

    Referential integrity is checked by counting rows per key on both sides, which avoids skewed joins.
    """
    cves, links, files, hunks = tables

    def count_unmatched(side: str, other_side: str) -> Column:
        return coalesce(F.sum(when(col(other_side) == 0, col(side))), lit(0)).alias(
            f"{side}_without_{other_side}"
        )

    def count_duplicates(*key_cols: str) -> Column:
        return count("*") - count_distinct(*key_cols)

    source_context = col("source_length").cast("bigint") - array_size("removed_lines")
    target_context = col("target_length").cast("bigint") - array_size("added_lines")
    length_mismatch = coalesce(source_context != target_context, lit(True))
    checks = [
        count_by_source("cve_id", cve=cves, link=links).agg(
            count_unmatched("cve", "link"), count_unmatched("link", "cve")
        ),
        links.agg(count_duplicates("cve_id", "commit_hash").alias("repeated_link")),
        count_by_source("url", link=links, file=files).agg(
            count_unmatched("link", "file"), count_unmatched("file", "link")
        ),
        files.agg(count_duplicates("url", "file_pos").alias("repeated_file")),
        count_by_source("file_id", hunk=hunks, file=files).agg(
            count_unmatched("hunk", "file")
        ),
        hunks.agg(count_if(length_mismatch).alias("hunk_lengths_disagree")),
    ]
    return _unpivot_aggregates(checks, "check_name", "violations")


def collection_funnel(tree: DataFrame, commit_text: DataFrame) -> DataFrame:
    """Count the distinct CVEs that reach each of ``FUNNEL_STAGES``, by CVE id year."""
    valid_records = parse_records(tree.filter(is_json_file("path"))).filter(
        col("status") == "ok"
    )
    flagged_records = valid_records.withColumn("gated", has_commit_url("content"))
    records = Scratch(tree.sparkSession).stage(
        flagged_records.select(
            "path",
            "cve_id",
            "gated",
            when(col("gated"), col("reference_urls")).alias("reference_urls"),
        )
    )

    def stage_index(stage: str) -> int:
        return FUNNEL_STAGES.index(stage)

    links = extract_commit_links(records).join(
        summarize_diff_validation(validate_commits(commit_text)), "url", "left"
    )
    is_parsed = col("status") == "ok"
    record_stage = when(col("gated"), stage_index("gated")).otherwise(
        stage_index("records")
    )
    link_stage = (
        when(is_parsed & (col("hunks") > 0), stage_index("with_hunks"))
        .when(is_parsed, stage_index("parsed"))
        .otherwise(stage_index("linked"))
    )
    cve_stages = records.select("cve_id", record_stage.alias("stage")).union(
        links.select("cve_id", link_stage)
    )
    max_stages = cve_stages.groupBy("cve_id").agg(F.max("stage").alias("stage"))
    yearly_counts = max_stages.groupBy(id_year("cve_id").alias("id_year")).agg(
        *[
            count_if(col("stage") >= stage_index(stage)).alias(stage)
            for stage in FUNNEL_STAGES
        ]
    )
    return yearly_counts.filter(col("id_year").isNotNull())


def _unpivot_aggregates(
    aggregates: list[DataFrame], name_col: str, value_col: str
) -> DataFrame:
    return union_by_name(
        df.unpivot([], df.columns, name_col, value_col) for df in aggregates
    )
