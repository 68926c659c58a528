"""Tests for the query plan properties that let jobs scale to very large tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from patchmine.operators.changes import snapshot_changes
from patchmine.operators.citations import get_cited_files
from patchmine.operators.skew import (
    ROWS_PER_SALT_SETTING,
    two_sided_salted_join,
    compute_salt_grids,
    hot_keys,
    salted_join,
)
from patchmine.plans.fetch import make_table_text_provider
from patchmine.queries.catalog import all_queries
from patchmine.schemas import Collection
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.tables import load_table, filter_by_keys
from tests.helpers import get_plan_metrics, rows, settings
from tests.test_queries_match_sql import assert_matches_sql

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def create_skewed_join_inputs(spark):
    key_col = when(col("id") % 3 == 0, "hot").when(
        col("id") % 30 == 1, "hot but unmatched"
    )
    left_df = spark.range(6000).withColumn(
        "key", key_col.when(col("id") > 2, col("id").cast("string"))
    )
    right_df = spark.range(3000).select(
        when(col("id") < 2, "hot").otherwise(col("id").cast("string")), "id"
    )
    return left_df, right_df.toDF("key", "value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df, right_df = create_skewed_join_inputs(spark)
    with settings(spark, {**LARGE_TABLE_SETTINGS, ROWS_PER_SALT_SETTING: "50"}):
        assert hot_keys(left_df, "key") == {"hot": 40, "hot but unmatched": 4}
        assert rows(salted_join(left_df, right_df, "key", how)) == rows(
            left_df.join(right_df, "key", how)
        )


def test_salt_counts_scale_with_join_output_size(spark):
    links_df, files_df = (
        spark.range(count).select(lit("u").alias("url")) for count in (9000, 300)
    )
    assert hot_keys(links_df, "url") == {}
    assert compute_salt_grids(links_df, files_df, "url") == {"u": (90, 3)}
    assert compute_salt_grids(files_df, links_df, "url") == {"u": (3, 90)}


def test_two_sided_salted_join_matches_unsalted_join_with_skew_on_either_side(spark):
    left_df, _ = create_skewed_join_inputs(spark)
    key_expr = "CASE WHEN id < 20 THEN 'hot' WHEN id < 900 THEN '4' WHEN id > 905 THEN string(id) END AS key"
    right_df = spark.range(1200).selectExpr(key_expr, "id AS value")
    with settings(spark, {**LARGE_TABLE_SETTINGS, ROWS_PER_SALT_SETTING: "50"}):
        assert compute_salt_grids(left_df, right_df, "key") == {
            "hot": (283, 3),
            "4": (1, 18),
            "hot but unmatched": (4, 1),
        }
        assert rows(two_sided_salted_join(left_df, right_df, "key")) == rows(
            left_df.join(right_df, "key")
        )


def test_detects_all_hot_keys_regardless_of_count(spark):
    with settings(spark, {ROWS_PER_SALT_SETTING: "10"}):
        salt_counts = hot_keys(
            spark.range(100_000).selectExpr("string(id % 5000) AS key"), "key"
        )
    assert salt_counts == {str(key): 2 for key in range(5000)}


def test_large_commit_with_two_links_is_spread_across_partitions(spark):
    links_df = spark.range(2).selectExpr("string(id) AS cve_id", "'u' AS url")
    files_df = spark.range(6000).selectExpr(
        "'u' AS url", "id AS file_pos", "string(id) AS file_id", "'' AS message"
    )
    with settings(spark, {**LARGE_TABLE_SETTINGS, ROWS_PER_SALT_SETTING: "50"}):
        joined_df = get_cited_files(Collection(None, links_df, files_df, None))
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert (
        sum(partition_sizes) == 12_000
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_snapshot_changes_does_not_shuffle_unchanged_content(spark):
    old_df = spark.range(5000).selectExpr(
        "string(id) AS path", "repeat('x', 100) AS content"
    )
    new_df = old_df.withColumn("content", expr("if(path = '7', 'edited', content)"))
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.enabled": "false"}
    ):
        changed_df = snapshot_changes(old_df, new_df)
        assert changed_df.collect() == [("7", "modified", "edited", False)]
        assert set(
            get_plan_metrics(changed_df, "Exchange", "shuffleRecordsWritten")
        ) == {1}


def test_small_batch_lookup_scans_small_fraction_of_table(spark, store):
    draft = store.draft()
    draft.replace(
        "cve",
        spark.range(40_000, numPartitions=20).selectExpr(
            "md5(string(id)) AS path", "'old' AS state"
        ),
    )
    paths_df = spark.range(12).selectExpr("md5(string(id)) AS path")
    draft.merge("cve", paths_df.withColumn("state", lit("new")), paths_df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = draft.search("cve", KeyFilter.of(paths_df)).select("state")
        assert matched_df.collect() == [("new",)] * 12
        assert (
            sum(get_plan_metrics(matched_df, "Scan parquet", "numOutputRows"))
            < 40_000 / 9
        )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left_df, right_df = create_skewed_join_inputs(spark)
    with settings(spark, {**LARGE_TABLE_SETTINGS, ROWS_PER_SALT_SETTING: "50"}):
        joined_df = salted_join(left_df, right_df.groupBy("key").count(), "key", "left")
        partition_sizes = [
            size for _, size in rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.parametrize(
    "name",
    ["cve_hunks", "most_fixed_files", "language_share_by_year", "cve_fix_clusters"],
)
def test_results_match_sql_with_salting_and_auto_broadcast_disabled(
    spark, data_root, name
):
    with settings(spark, {**LARGE_TABLE_SETTINGS, ROWS_PER_SALT_SETTING: "1"}):
        assert_matches_sql(spark, name, data_root / "sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "validate_cve_documents",
        "flatten_cve_fields",
        "split_reference_urls",
        "validate_diffs",
        "diff_lines",
    ],
)
def test_parsing_never_shuffles(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_records_and_diffs_are_parsed_once_without_python_udfs(plan_of):
    links_plan = plan_of("top_repositories_from_tree")
    hunks_plan = plan_of("hunk_side_lines")
    assert links_plan.count("from_json(") == 1 and hunks_plan.count("split(diff#") == 1
    assert "EvalPython" not in links_plan + hunks_plan


@pytest.mark.parametrize(
    ("name", "read"),
    [
        ("yearly_report", {"path", "cve_id"}),
        ("validate_diffs", {"url", "diff"}),
        ("word_count_summary", {"added_lines", "removed_lines"}),
        (
            "repository_profiles",
            {"cve_id", "repo", "url", "file_id", "file_pos", "programming_language"},
        ),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, read):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(name)))
    assert set(re.findall(r"(\w+):", schemas)) == read


def test_patch_subject_is_extracted_before_shuffle(spark, data_root, capsys):
    commit_text_df = load_table(spark, str(data_root / "sf0.001"), "commit_text")
    with settings(spark, LARGE_TABLE_SETTINGS):
        make_table_text_provider(commit_text_df)(commit_text_df.select("url")).explain(
            "formatted"
        )
    shuffled_columns = " ".join(
        re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    )
    assert "message#" in shuffled_columns and "patch#" not in shuffled_columns


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(programming_language,C)" in plan_of("fix_pairs")
    assert "LessThanOrEqual(hunk_length" in plan_of("hunk_length_inliers")


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("most_fixed_files"))


def test_key_lookup_skips_files_without_matching_keys(spark, store):
    draft = store.draft()
    draft.replace(
        "texts", spark.range(200, numPartitions=20).withColumn("text", lit("old"))
    )
    draft.merge(
        "texts", spark.range(3, 4).withColumn("text", lit("new")), spark.range(3, 4)
    )
    table_df = draft.read("texts")
    keys_df = spark.range(3, 5)
    assert rows(filter_by_keys(table_df.distinct(), keys_df)) == [
        (3, "new"),
        (4, "old"),
    ]
    assert rows(filter_by_keys(table_df, spark.range(900, 901))) == []

    matched_df = filter_by_keys(table_df, keys_df)
    # Corrupt the other files so that the test fails if the lookup opens any of them.
    for file in sorted(Path(draft.folders("texts")[0]).glob("part-*"))[1:]:
        file.write_bytes(b"not Parquet")
    assert rows(matched_df) == [(3, "new"), (4, "old")]
