from bisect import bisect_left, bisect_right

from pyspark.sql.functions import array, col, expr, lit

from patchmine.analytics.sketches import frequent_words
from patchmine.queries import hunk_sizes, reports
from patchmine.queries.hunk_sizes_sql import EXACT_WORD_COUNTS_SQL, SORTED_SIZES_SQL
from patchmine.queries.reports_sql import EXACT_DISTINCT_COUNTS_SQL
from tests.helpers import run_sql


def test_approx_distinct_counts_are_within_five_percent(spark, data_root):
    data_dir = data_root / "sf0.1"
    exact = {
        row["vcs"]: row
        for row in run_sql(data_dir, EXACT_DISTINCT_COUNTS_SQL).to_pylist()
    }
    estimates = reports.approx_distinct_counts(spark, str(data_dir)).collect()
    assert {row.vcs: row.links for row in estimates} == {
        vcs: row["links"] for vcs, row in exact.items()
    }
    for row in estimates:
        for measure in ("projects", "cves", "commits"):
            exact_count = exact[row.vcs][measure]
            assert abs(row[measure] - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_root):
    data_dir = data_root / "sf0.1"
    exact = {
        tuple(row.values())[:2]: row["sizes"]
        for row in run_sql(data_dir, SORTED_SIZES_SQL).to_pylist()
    }
    estimates = hunk_sizes.approx_size_quantiles(spark, str(data_dir)).collect()
    assert sorted(row[:3] for row in estimates) == [
        (*key, p) for key in sorted(exact) for p in (25, 50, 75, 95)
    ]
    for language, measure, percentile, n, estimate in estimates:
        values = exact[language, measure]
        assert n == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile + 1) / 100 * n + 1
        assert bisect_right(values, estimate) >= (percentile - 1) / 100 * n - 1


def test_approx_frequent_words_includes_all_frequent_and_no_rare_words(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    exact = {
        (row["category"], row["word"]): row
        for row in run_sql(data_dir, EXACT_WORD_COUNTS_SQL).to_pylist()
    }
    estimates = {
        row[:2]: row
        for row in hunk_sizes.approx_frequent_words(spark, str(data_dir)).collect()
    }
    frequent_keys = {
        key
        for key, row in exact.items()
        if 500 * row["occurrences"] >= row["total_words"]
    }
    assert frequent_keys and frequent_keys <= estimates.keys()
    for key, row in estimates.items():
        assert row.total_words == exact[key]["total_words"]
        assert (
            abs(row.estimate - exact[key]["occurrences"])
            <= 0.001 * row.total_words
            <= exact[key]["occurrences"]
        )


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    # Of a million synthetic words, ``common`` is exactly 0.2%, ``scarce`` is just under 0.1%, and the rest are unique.
    word_col = expr(
        "CASE WHEN id % 500 = 0 THEN 'common' WHEN id % 1002 = 1 THEN 'scarce' ELSE string(id) END"
    )
    hunks_df = spark.range(1_000_000, numPartitions=8).select(
        lit("f").alias("file_id"),
        col("id").alias("hunk_pos"),
        array(word_col).alias("added_lines"),
        array(lit(" ")).alias("removed_lines"),
    )
    (row,) = frequent_words(hunks_df).collect()
    assert (row.category, row.word, row.total_words) == (
        "added_lines",
        "common",
        1_000_000,
    )
    assert abs(row.estimate - 2_000) <= 500
