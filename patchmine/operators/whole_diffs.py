"""Reconstruct each commit's full diff from its stored files and hunks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from patchmine.operators.citations import counted_files
from patchmine.operators.diffs import with_diff_status
from patchmine.schemas import Collection


def reconstruct_diffs(tables: Collection) -> DataFrame:
    """Return ``cve_ids``, ``message``, ``diff``, ``status`` and ``has_gaps`` for each ``url`` with stored files.

    Uncited commits are included, and commits stored more than once are deduplicated. Missing values are treated as
    empty and nothing is repaired, so a corrupt commit keeps its row: ``has_gaps`` flags a value, file or hunk that is
    known to be missing, and ``status`` is the validation result that a fetched diff would get.

    Each group holds only the parts of one output row. Hunks are concatenated before the join with CVEs, so a commit
    with many of both costs their sum rather than their product.
    """
    hunks_by_file = tables.hunks.groupBy("file_id").agg(
        _concat_in_order("hunk_pos", "hunk").alias("hunks"),
        (_has_position_gaps("hunk_pos") | bool_or(isnull("hunk"))).alias("lacks_hunks"),
    )
    headers = tables.patches.select(
        "url",
        "file_pos",
        "file_id",
        "message",
        "patch_info",
        "source_file",
        "target_file",
    )
    body = concat_ws(
        "", lit("--- "), "source_file", lit("\n+++ "), "target_file", lit("\n"), "hunks"
    )
    is_body_incomplete = (
        col("lacks_hunks") | isnull("source_file") | isnull("target_file")
    )
    files = (
        counted_files(headers)
        .join(hunks_by_file, "file_id", "left")
        .withColumns(
            {
                "text": concat_ws("", "patch_info", when(isnotnull("hunks"), body)),
                "lacks": isnull("patch_info")
                | (isnotnull("hunks") & is_body_incomplete),
            }
        )
    )
    commits = files.groupBy("url").agg(
        min_by("message", "file_pos").alias("message"),
        _concat_in_order("file_pos", "text").alias("diff"),
        (_has_position_gaps("file_pos") | bool_or("lacks")).alias("has_gaps"),
    )
    cves_by_url = tables.repository.groupBy("url").agg(
        sort_array(collect_set("cve_id")).alias("cve_ids")
    )
    cve_ids = coalesce("cve_ids", array()).alias("cve_ids")
    validated = with_diff_status(commits.join(cves_by_url, "url", "left"))
    return validated.select("url", cve_ids, "message", "diff", "status", "has_gaps")


def _concat_in_order(position_col: str, text_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(position_col, text_col)))[text_col], ""
    )


def _has_position_gaps(position_col: str) -> Column:
    """Return whether a group's positions, assumed distinct, differ from the contiguous sequence 0, 1, 2, ..."""
    return (F.min(position_col) != 0) | (F.max(position_col) != count("*") - 1)
