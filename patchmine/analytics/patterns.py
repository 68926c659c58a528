"""Mine frequent function call replacements from the fixes for each CWE."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    when,
)

from patchmine.functions.identifiers import cwe_ids
from patchmine.operators.citations import (
    count_citing_cves,
    counted_files,
    dedupe_cves_by_id,
)
from patchmine.operators.frames import with_pushdown_barrier
from patchmine.operators.skew import two_sided_salted_join, salted_join
from patchmine.schemas import Collection
from patchmine.sources.scratch import Scratch

_PATTERN_KEY = ["cwe_id", "old_call", "new_call"]


def replaced_calls(tables: Collection, min_commits: int = 3) -> DataFrame:
    """Return, per CWE, the pairs of calls removed and added in the same hunk in at least ``min_commits`` commits.

    ``cves`` counts the CVEs with that CWE that cite those commits. ``confidence`` is ``commits`` divided by the number
    of the CWE's commits that remove ``old_call``, with or without a replacement. Hunks with null lines are excluded.
    """
    scratch = Scratch(tables.hunks.sparkSession)
    cve_cwes = dedupe_cves_by_id(tables.cve, "problem_types").withColumn(
        "cwe_id", explode(cwe_ids("problem_types"))
    )
    links = scratch.stage(
        tables.repository.join(cve_cwes, "cve_id").select("cwe_id", "cve_id", "url")
    )
    call_changes = two_sided_salted_join(
        _changed_calls(tables, scratch), links.select("cwe_id", "url").distinct(), "url"
    )
    pairs = scratch.stage(
        _frequent_call_replacements(scratch, call_changes, min_commits)
    )

    pattern_support = pairs.groupBy(*_PATTERN_KEY, "dropping").agg(
        count("*").alias("commits")
    )
    cve_counts = count_citing_cves(
        links, "cwe_id", pairs.select("url", "old_call", "new_call").distinct()
    )
    patterns = pattern_support.filter(col("commits") >= min_commits).join(
        cve_counts, _PATTERN_KEY
    )
    return patterns.select(
        *_PATTERN_KEY,
        "commits",
        "cves",
        (col("commits") / col("dropping")).alias("confidence")
    )


def _frequent_call_replacements(
    scratch: Scratch, call_changes: DataFrame, min_commits: int
) -> DataFrame:
    """Return one row per candidate pattern and ``url``; ``dropping`` counts the commits that remove the old call.

    Removed or added calls below the minimum support cannot form a frequent pattern, so they are pruned before pairing.
    """
    hunks = scratch.stage(
        call_changes.withColumn("hunk", monotonically_increasing_id())
    )
    stacked = hunks.selectExpr(
        "hunk",
        "url",
        "cwe_id",
        "stack(2, true, dropped, false, introduced) AS (is_old, calls)",
    )
    join_key = concat_ws(" ", "call", "is_old", "cwe_id")
    calls = (
        stacked.withColumn("call", explode("calls"))
        .drop("calls")
        .withColumn("key", join_key)
    )
    support = (
        calls.groupBy("key")
        .agg(count_distinct("url").alias("commits"))
        .filter(col("commits") >= min_commits)
    )

    removed_call = struct(
        col("call").alias("old_call"), col("commits").alias("dropping")
    )
    frequent_calls = (
        salted_join(calls, scratch.stage(support), "key")
        .groupBy("hunk", "url", "cwe_id")
        .agg(
            collect_list(when(col("is_old"), removed_call)).alias("dropped"),
            collect_list(when(~col("is_old"), col("call"))).alias("introduced"),
        )
    )
    pairs = frequent_calls.select("*", inline("dropped")).withColumn(
        "new_call", explode("introduced")
    )
    return pairs.select(*_PATTERN_KEY, "dropping", "url").distinct()


def _changed_calls(tables: Collection, scratch: Scratch) -> DataFrame:
    """Return the ``url`` and the ``dropped`` and ``introduced`` calls for each hunk that removes at least one call."""

    def extract_calls(lines_col: str) -> Column:
        return regexp_extract_all(
            concat_ws("\n", lines_col), lit(r"(?<!\w)(\w++)\("), 1
        )

    lines = tables.hunks.select("file_id", "removed_lines", "added_lines").dropna()
    hunks = with_pushdown_barrier(
        lines,
        removed=extract_calls("removed_lines"),
        added=extract_calls("added_lines"),
    ).select(
        "file_id",
        array_except("removed", "added").alias("dropped"),
        array_except("added", "removed").alias("introduced"),
    )
    files = counted_files(tables.patches.select("url", "file_pos", "file_id"))
    hunks_with_removals = hunks.filter(size("dropped") > 0).join(files, "file_id")
    return scratch.stage(hunks_with_removals.select("url", "dropped", "introduced"))
