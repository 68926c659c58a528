"""Evaluate models on held-out rows of the sample tables. The code snippets below are synthetic test data."""

import pytest
from pyspark.sql.functions import array, col, format_string, lit, when

from patchmine.learning import repairs, severity, suggestions, vulnerable_code, weakness
from patchmine.learning.evaluation import area_under_roc, is_held_out
from patchmine.sources.tables import load_collection
from tests import samples
from tests.helpers import assert_same_rows, create_df, rows, run_sql


@pytest.fixture(scope="module")
def data(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def tables(spark, data):
    return load_collection(spark, str(data))


def published(model_result, store):
    snapshot = model_result.publish(store, "predictions")
    return snapshot.read("predictions"), snapshot.report


def assert_predictions_match_sql(predictions, data, sql):
    expected = run_sql(data, sql)
    assert_same_rows(predictions.select(*expected.column_names).toArrow(), expected)


def data_split_sql(key: str, label: str = "label") -> str:
    return f"""CASE WHEN {label} IS NULL THEN 'unlabelled' WHEN sha256({key})[1] IN ('0', '1', '2', '3') THEN 'test'
        ELSE 'train' END AS data_split"""


def single_cwe_label_sql(list_column: str) -> str:
    distinct_cwes = (
        f"list_distinct([item FOR item IN {list_column} IF starts_with(item, 'CWE-')])"
    )
    return f"CASE WHEN len({distinct_cwes}) = 1 THEN {distinct_cwes}[1] END AS label"


def make_fix_hunk(file_id, old, new, language="C"):
    return {
        "file_id": file_id,
        "hunk_pos": 0,
        "programming_language": language,
        "removed_lines": [old],
        "added_lines": [new] if new else [],
        "code_before": f"begin();\n{old}end();\n",
        "code_after": f"begin();\n{new}end();\n",
    }


def test_cve_weakness_model_beats_majority_class_baseline(tables, data, store):
    predictions, metrics = published(weakness.predict_cve_weakness(tables.cve), store)
    assert (
        metrics["test_rows"] >= 200
        and metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.25
    )
    assert predictions.filter(
        "predicted IS NULL OR NOT confidence BETWEEN 0 AND 1"
    ).isEmpty()
    labels_sql = f"SELECT cve_id, {single_cwe_label_sql('problem_types')} FROM stored_cve WHERE len(descriptions) > 0"
    assert_predictions_match_sql(
        predictions, data, f"SELECT *, {data_split_sql('cve_id')} FROM ({labels_sql})"
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root):
    cves_df = load_collection(spark, str(data_root / "sf0.01")).cve
    masked_labels = when(is_held_out("cve_id"), array(lit("CWE-0"))).otherwise(
        col("problem_types")
    )
    original_predictions, masked_predictions = (
        weakness.predict_cve_weakness(df)
        .predictions.select("cve_id", "predicted", "confidence")
        .toArrow()
        for df in (
            cves_df,
            cves_df.withColumn("problem_types", masked_labels).repartition(3),
        )
    )
    assert_same_rows(original_predictions, masked_predictions)


def test_commit_weakness_model_beats_majority_class_baseline(tables, data, store):
    predictions, metrics = published(weakness.classify_commits(tables), store)
    assert (
        metrics["test_rows"] >= 200
        and metrics["accuracy"] >= metrics["baseline_accuracy"] + 0.10
    )
    commits_sql = """
        SELECT url, min(lower(commit_hash)) AS hash, flatten(list(problem_types)) AS named
        FROM stored_repository LEFT JOIN stored_cve USING (cve_id) SEMI JOIN stored_patches USING (url)
        GROUP BY url"""
    assert_predictions_match_sql(
        predictions,
        data,
        f"SELECT url, {single_cwe_label_sql('named')}, {data_split_sql('hash')} FROM ({commits_sql})",
    )


def test_severity_model_beats_mean_baseline(tables, data, store):
    predictions, metrics = published(severity.predict_severity(tables.cve), store)
    assert (
        metrics["test_rows"] >= 200
        and metrics["error"] <= 0.8 * metrics["baseline_error"]
    )
    assert predictions.filter(
        "predicted IS NULL OR NOT predicted BETWEEN 0 AND 10"
    ).isEmpty()
    label_sql = "json_extract(metrics, '$[*].cvssV3_1.baseScore')[1]::DOUBLE AS label"
    assert_predictions_match_sql(
        predictions,
        data,
        f"SELECT cve_id, {label_sql}, {data_split_sql('cve_id')} FROM stored_cve",
    )


def test_vulnerable_code_scores_higher_than_fixed_code(tables, data, store):
    predictions, metrics = published(
        vulnerable_code.predict_vulnerable_code(tables.hunks), store
    )
    assert metrics["test_rows"] >= 400 and metrics["area_under_roc"] >= 0.65
    expected_sql = f"""
        SELECT file_id, hunk_pos, unnest(['before', 'after']) AS side, unnest([1, 0]) AS label,
            {data_split_sql("code_before", label="1")}
        FROM stored_hunks
        WHERE programming_language = 'C' AND code_before <> '' AND code_after NOT IN ('', code_before)"""
    assert_predictions_match_sql(predictions, data, expected_sql)


def test_area_under_roc_gives_ties_half_credit(spark):
    scored_rows = [
        ("test", 1, 0.9),
        ("test", 1, 0.5),
        ("test", 0, 0.5),
        ("test", 0, 0.1),
        ("train", 0, 1.0),
    ]
    assert area_under_roc(
        create_df(spark, "data_split string, label int, score double", scored_rows)
    ) == {
        "test_rows": 4,
        "area_under_roc": 0.875,
    }


def test_suggested_fixes_come_from_training_hunks_in_same_language(tables, data, store):
    predictions, metrics = published(
        suggestions.suggest_for_held_out(tables.hunks), store
    )
    assert metrics["test_rows"] >= 500 and metrics["mean_overlap"] >= 0.08
    expected_sql = rf"""
        WITH usable AS (
            SELECT *, sha256(code_before) < '4' AS held_out,
                list_distinct(regexp_extract_all(array_to_string(added_lines, ' '), '\w+')) AS names
            FROM stored_hunks WHERE len(removed_lines) > 0 AND len(added_lines) > 0
        )
        SELECT test.file_id, test.hunk_pos, donor.file_id AS donor_file_id,
            len(list_intersect(test.names, donor.names))
                / greatest(list_unique(test.names || donor.names), 1) AS overlap
        FROM usable test
        LEFT JOIN read_parquet('{store.snapshot().folders("predictions")[0]}/*.parquet') USING (file_id, hunk_pos)
        LEFT JOIN usable donor ON donor.file_id = donor_file_id AND donor.hunk_pos = donor_hunk_pos
            AND donor.programming_language = test.programming_language AND NOT donor.held_out
        WHERE test.held_out"""
    assert_predictions_match_sql(predictions, data, expected_sql)


def test_suggests_fix_from_hunk_with_same_bug(spark):
    train_hunks = [
        make_fix_hunk("copy", "strcpy(a, b);\n", "strlcpy(a, b, sizeof(a));\n"),
        make_fix_hunk("free", "free(p);\n", "drop(p);\n"),
    ]
    test_hunks = [
        make_fix_hunk("x", "strcpy(to, text);\n", ""),
        make_fix_hunk("y", "free(q);\n", ""),
        make_fix_hunk("z", "free(q)\n", "", "Go"),
    ]
    prototypes = suggestions.select_prototypes(
        samples.stored(spark, "hunks", train_hunks)
    )
    suggestions_df = suggestions.suggest_fixes(
        samples.stored(spark, "hunks", test_hunks), prototypes
    )
    assert rows(suggestions_df, "file_id", "donor_file_id") == [
        ("x", "copy"),
        ("y", "free"),
    ]


def test_repair_rules_generalize_across_variable_names(spark):
    train_hunks = [
        *[
            make_fix_hunk(
                name, f"strcpy({name}, s);\n", f"strlcpy({name}, s, sizeof({name}));\n"
            )
            for name in "ab"
        ],
        *[make_fix_hunk(name, f"debug({name});\n", "") for name in "cd"],
        make_fix_hunk("e", "seen_once(e);\n", "other(e);\n"),
    ]
    test_hunks = [
        make_fix_hunk("x", "\t strcpy(to,text);\r\n", ""),
        make_fix_hunk("y", "debug(key);\n", ""),
        make_fix_hunk("z", "seen_once(z);\n", ""),
    ]
    rules = repairs.learn_rules(samples.stored(spark, "hunks", train_hunks))
    repaired_df = repairs.repair(samples.stored(spark, "hunks", test_hunks), rules)
    assert rows(repaired_df, "file_id", "edited_lines", "repaired_code") == [
        ("x", [1], "begin();\n\t strlcpy(to, text, sizeof(to));\r\nend();\n"),
        ("y", [1], "begin();\nend();\n"),
        ("z", [], "begin();\nseen_once(z);\nend();\n"),
    ]


def test_learns_guard_insertions_and_multiline_fixes(spark):
    guard_fix = "use({0});\n", "if (!{0})\n    return;\nuse({0});\n"
    multiline_fix = (
        "lock({0});\nwork();\nunlock({0});\n",
        "acquire({0});\nwork();\nrelease({0});\n{0} = 0;\n",
    )
    train_hunks = [
        make_fix_hunk(name + old, old.format(name), new.format(name))
        for old, new in (guard_fix, multiline_fix)
        for name in "abc"
    ]
    test_hunks = [
        make_fix_hunk("x", "\tuse(item);\r\n", ""),
        make_fix_hunk("y", multiline_fix[0].format("mutex"), ""),
    ]
    rules = repairs.learn_rules(samples.stored(spark, "hunks", train_hunks))
    assert rows(
        repairs.repair(samples.stored(spark, "hunks", test_hunks), rules),
        "file_id",
        "repaired_code",
    ) == [
        ("x", "begin();\n\tif (!item)\r\n\t    return;\r\n\tuse(item);\r\nend();\n"),
        ("y", f"begin();\n{multiline_fix[1].format('mutex')}end();\n"),
    ]


def test_classifier_handles_high_cardinality_labels_and_tokens(spark):
    class_id = col("id") % 5000
    cves_df = spark.range(60_000).select(
        col("id").cast("string").alias("cve_id"),
        array(format_string("flaw%d in a product", class_id)).alias("descriptions"),
        lit("").alias("meta_title"),
        array(format_string("CWE-%d", class_id)).alias("problem_types"),
    )
    model_result = weakness.predict_cve_weakness(cves_df)
    assert model_result.score(model_result.predictions)["accuracy"] > 0.99


def test_area_under_roc_does_not_treat_nearly_equal_scores_as_ties(spark):
    scored_df = create_df(
        spark,
        "data_split string, label int, score double",
        [("test", 1, 1 - 1e-9), ("test", 0, 1 - 1e-8)],
    )
    assert area_under_roc(scored_df)["area_under_roc"] == 1


def test_repairs_locate_faults_and_reproduce_held_out_fixes(tables, data, store):
    predictions, metrics = published(repairs.repair_held_out(tables.hunks), store)
    assert_predictions_match_sql(
        predictions,
        data,
        "SELECT file_id, hunk_pos FROM stored_hunks WHERE sha256(code_before) < '4'",
    )
    assert (
        metrics["test_rows"] >= 500
        and metrics["fault_found"] >= 0.5
        and metrics["exact_match"] >= 0.1
    )


@pytest.mark.parametrize("held_out", [True, False])
def test_models_handle_empty_or_featureless_training_set(spark, held_out):
    cve_fields = {
        "descriptions": ["!"],
        "problem_types": ["CWE-1"],
        "metrics": '[{"cvssV3_1": {"baseScore": 5}}]',
    }
    cves_df = samples.stored(
        spark, "cve", [{"cve_id": samples.cve_id(i), **cve_fields} for i in range(12)]
    )
    cves_df = cves_df.filter(is_held_out("cve_id") == held_out)
    weakness_predictions = weakness.predict_cve_weakness(cves_df).predictions
    assert set(rows(weakness_predictions, "predicted", "confidence")) == {
        (None, None) if held_out else ("CWE-1", 1.0)
    }
    assert set(rows(severity.predict_severity(cves_df).predictions, "predicted")) == {
        (None if held_out else 5.0,)
    }
