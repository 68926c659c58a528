"""Approximate statistics for very large stores. Each runs in a single pass and shuffles only small summaries."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

from patchmine.analytics.sizes import hunk_words
from patchmine.functions.words import word_count
from patchmine.operators.distributions import FREQUENCY, build_frequency_table

# 2^15 HyperLogLog registers give a standard error of about 0.6 percent.
_HLL_PRECISION = 15
_DISTINCT_MEASURES = {"projects": "repo", "cves": "cve_id", "commits": "url"}

_PERCENTILES = (25, 50, 75, 95)

# Word sketches use a two-stage aggregation so that no single task has to merge every partition's sketch.
_MERGE_GROUPS = 512


def distinct_counts(repository: DataFrame) -> DataFrame:
    """Count links and estimate distinct projects, CVEs and commits per code host, plus an ``all`` total row."""
    sketches = repository.groupBy("vcs").agg(
        count("*").alias("links"),
        *[
            hll_sketch_agg(xxhash64(column), _HLL_PRECISION).alias(name)
            for name, column in _DISTINCT_MEASURES.items()
        ],
    )
    overall = sketches.agg(
        lit("all").alias("vcs"),
        coalesce(F.sum("links"), lit(0)).alias("links"),
        *[hll_union_agg(name).alias(name) for name in _DISTINCT_MEASURES],
    )
    return sketches.union(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in _DISTINCT_MEASURES}
    )


def size_quantiles(hunks: DataFrame) -> DataFrame:
    """Compute the nearest-rank quartiles and 95th percentile of hunk lengths and word counts per language.

    For small integers, a frequency table is smaller than a quantile sketch and has no rank error.
    """
    word_counts = {
        f"{side}_words": word_count(f"{side}_lines") for side in ("removed", "added")
    }
    stacked = hunks.withColumns(word_counts).unpivot(
        "programming_language", ["hunk_length", *word_counts], "measure", "size"
    )
    group_cols = ("programming_language", "measure")
    cumulative = build_frequency_table(stacked, "size", *group_cols).withColumns(
        {
            "n": F.sum(FREQUENCY).over(Window.partitionBy(*group_cols)),
            "at_or_below": F.sum(FREQUENCY).over(
                Window.partitionBy(*group_cols).orderBy("size")
            ),
        }
    )
    candidates = cumulative.withColumn(
        "percent", explode(lit(list(_PERCENTILES)))
    ).filter("100 * at_or_below >= percent * n")
    return candidates.groupBy(*group_cols, "percent", "n").agg(
        F.min("size").alias("estimate")
    )


def frequent_words(hunks: DataFrame, support: float = 0.002) -> DataFrame:
    """Find words with a relative frequency of at least ``support`` among the removed or the added words.

    Words below ``support / 2`` are never reported, and the count error is at most ``support / 4`` of the total.
    """
    # A frequent-items sketch that tracks m items has a count error below 3.5 / m of the total.
    max_tracked = math.ceil(16 / support)
    max_reported = math.ceil(2 / support)
    occurrences = hunk_words(hunks).select(
        "category", explode_outer("word_list").alias("word")
    )
    partial_sketches = (
        occurrences.filter(col("word").isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("category", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
            count("*").alias("words"),
        )
    )
    merged = partial_sketches.groupBy("category").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_reported}) AS top"
        ),
        F.sum("words").alias("total_words"),
    )
    counts = merged.select(
        "category", inline("top").alias("word", "estimate"), "total_words"
    )
    return counts.filter(col("estimate") >= 0.75 * support * col("total_words"))
