"""Test fix analytics on synthetic tables with a shared commit stored twice and a CVE ID under two paths."""

import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import array, explode, lit

from patchmine.analytics import fixes
from patchmine.analytics.patterns import replaced_calls
from patchmine.analytics.timing import fix_lead_times
from patchmine.functions.diff_text import mail_date
from patchmine.operators.citations import count_citing_cves, cve_hunks
from patchmine.operators.records import parse_cve_table
from patchmine.plans.exports import FIX_PAIRS, export_fix_pairs
from tests import samples
from tests.helpers import evaluate, create_df, rows


@pytest.fixture(scope="module")
def tables(spark):
    def to_dicts(columns, *values):
        return [dict(zip(columns.split(), row)) for row in values]

    high_severity = '[{"cvssV3_1": {"baseSeverity": "HIGH"}}]'
    cves = [
        ("a", "A", ["CWE-1", "CWE-1"], high_severity),
        ("z", "A", ["CWE-9"], None),
        ("b", "B", ["CWE-1"], None),
        ("c", "C"),
    ]
    collection = samples.collection(
        spark,
        repository=to_dicts(
            "cve_id repo url",
            ("A", "r", "u"),
            ("A", "r", "u"),
            ("B", "r", "u"),
            ("B", "r", "v"),
        ),
        patches=to_dicts(
            "url file_pos file_id",
            ("u", 0, "f1"),
            ("u", 0, "f2"),
            ("u", 1, "f3"),
            ("v", 0, "f4"),
        ),
        hunks=to_dicts(
            "file_id hunk_pos file_path programming_language added_lines",
            ("f1", 0, "x.c", "C", ["a", "b"]),
            ("f1", 1, "x.c", "C", None),
            ("f2", 0, "x.c", "C", ["a", "b"]),
            ("f4", 0, "y.go", "Go", ["a"]),
        ),
    )
    schema = "path string, cve_id string, problem_types array<string>, metrics string"
    return collection._replace(cve=create_df(spark, schema, cves))


def test_duplicate_rows_do_not_fan_out_hunks(tables, store):
    expected = [
        ("A", "f1", 0),
        ("A", "f1", 1),
        ("B", "f1", 0),
        ("B", "f1", 1),
        ("B", "f4", 0),
    ]
    assert rows(cve_hunks(tables), "cve_id", "file_id", "hunk_pos") == expected
    assert (
        rows(
            export_fix_pairs(tables, store).read(FIX_PAIRS),
            "cve_id",
            "file_id",
            "hunk_pos",
        )
        == expected
    )


def test_shared_commit_counts_per_cve_and_cve_ids_are_deduplicated(tables):
    assert rows(fixes.cve_fix_sizes(tables)) == [
        ("A", 1, 1, 2, 2, 0, ["C"]),
        ("B", 2, 2, 3, 3, 0, ["C", "Go"]),
        ("C", 0, 0, 0, 0, 0, []),
    ]
    by_severity = rows(
        fixes.fix_size_by_severity(tables), "severity", "cves", "max_lines"
    )
    assert by_severity == [("HIGH", 1, 2), ("unrated", 1, 3)]
    assert rows(fixes.cwe_language_matrix(tables)) == [
        ("CWE-1", "C", 2, 4, 80.0),
        ("CWE-1", "Go", 1, 1, 20.0),
    ]


def test_shared_commit_counts_once_per_repository(tables):
    assert rows(fixes.repository_profiles(tables)) == [("r", 2, 2, None, None, 3, "C")]
    assert rows(fixes.most_fixed_files(tables)) == [
        ("r", 1, "x.c", 2, 1, 2),
        ("r", 2, "y.go", 1, 1, 1),
    ]


def test_cve_with_two_commits_on_same_path_counts_once(spark, tables):
    hunks_df = tables.hunks.withColumn("file_path", lit("x.c"))
    assert rows(fixes.most_fixed_files(tables._replace(hunks=hunks_df))) == [
        ("r", 1, "x.c", 2, 2, 3)
    ]


def test_commit_with_many_cves_and_files_avoids_join_explosion(spark, tables):
    links_df = spark.range(400_000).selectExpr(
        "string(id) AS cve_id", "'r' AS repo", "'u' AS url"
    )
    files_df = spark.range(6000).selectExpr(
        "'u' AS url", "int(id) AS file_pos", "string(id) AS file_id"
    )
    hunks_df = files_df.selectExpr(
        "file_id",
        "file_id AS file_path",
        "array('') AS added_lines",
        "array() AS removed_lines",
    )
    ranking_df = fixes.most_fixed_files(
        tables._replace(repository=links_df, patches=files_df, hunks=hunks_df), k=2
    )
    assert rows(ranking_df) == [
        ("r", 1, "0", 400_000, 1, 1),
        ("r", 2, "1", 400_000, 1, 1),
    ]


def test_large_commit_avoids_join_explosion_when_each_cve_also_cites_another_commit(
    spark,
):
    cves_df = spark.range(200_000).selectExpr("string(id) AS cve_id", "'r' AS repo")
    links_df = cves_df.withColumn("url", explode(array(lit("large"), "cve_id")))
    large_commit_df = spark.range(6000).selectExpr(
        "'large' AS url", "string(id) AS path"
    )
    small_commits_df = cves_df.selectExpr(
        "cve_id AS url", "explode(array('0', 'news')) AS path"
    )
    counts_df = count_citing_cves(
        links_df, "repo", large_commit_df.union(small_commits_df)
    )
    assert rows(counts_df.groupBy("cves").count()) == [(200_000, 6001)]


def test_count_citing_cves_matches_naive_join(spark):
    randrange = random.Random(0).randrange
    links = [
        (f"r{randrange(2)}", f"cve{randrange(90)}", f"u{randrange(12)}")
        for _ in range(400)
    ]
    paths = sorted({(f"u{randrange(10)}", f"p{randrange(9)}") for _ in range(30)})
    joined = {
        (repo, path, cve)
        for repo, cve, url in links
        for commit_url, path in paths
        if url == commit_url
    }
    expected = sorted(
        (*key, cve_count)
        for key, cve_count in Counter(row[:2] for row in joined).items()
    )
    links_df = create_df(spark, "repo string, cve_id string, url string", links)
    paths_df = create_df(spark, "url string, path string", paths)
    assert rows(count_citing_cves(links_df, "repo", paths_df)) == expected
    assert (
        rows(count_citing_cves(links_df, "repo", paths_df.filter("path = 'none'")))
        == []
    )


def test_replaced_calls_counts_distinct_commits_and_cves(spark, tables):
    hunk_rows = [
        ("f1", ["if(strcpy(a)) strcpy (b)", None], ["if(strlcpy(a))"]),
        ("f1", ["strcpy(", "split", "(c)"], ["strlcpy( strlcpy("]),
        ("f2", ["strcpy("], ["second_copy("]),
        ("f3", ["strcpy("], None),
        ("f4", ["strcpy("], []),
    ]
    hunks_df = create_df(
        spark,
        "file_id string, removed_lines array<string>, added_lines array<string>",
        hunk_rows,
    )
    assert rows(replaced_calls(tables._replace(hunks=hunks_df), 1)) == [
        ("CWE-1", "strcpy", "strlcpy", 1, 2, 0.5)
    ]


def test_mail_date_parses_valid_headers_and_returns_null_otherwise(spark):
    header = "Date: Sun, 5 Mar 2019 14:03:09 -0830"
    valid_mails = [
        f"From x\n{header} \r\nDate: Tue, 1 Jan 2000 00:00:00 +0000\n",
        header.replace(" 5", " 05").replace("-", "+"),
    ]
    invalid_mails = [
        None,
        f"\n{header}",
        f"From x\n\n{header}",
        f"Date: \n{header}",
        header.lower(),
    ]
    invalid_mails += [header.replace("5 Mar", "30 Feb"), header.replace("Mar", "Mrz")]
    assert evaluate(spark, mail_date, valid_mails + invalid_mails) == [
        datetime(2019, 3, 5, 22, 33, 9, tzinfo=UTC),
        datetime(2019, 3, 5, 5, 33, 9, tzinfo=UTC),
        *[None] * len(invalid_mails),
    ]


def test_lead_times_match_hand_computed_values(spark):
    early_url, late_url, undated_url = map(samples.commit_url, "abc")

    def make_record(number: int, day: int, *urls: str) -> str:
        return samples.record(
            number, *urls, metadata={"datePublished": f"2020-03-{day:02d}T00:00:00Z"}
        )

    files = {
        "a/CVE-1.json": make_record(1, 11, early_url, undated_url),
        "b/CVE-1.json": make_record(1, 25, late_url),
        "CVE-2.json": make_record(2, 8, late_url),
        "CVE-3.json": make_record(3, 8, undated_url),
    }
    dates = {
        early_url: "Sun, 1 Mar 2020 00:00:00 +0000",
        late_url: "Tue, 10 Mar 2020 14:00:00 +0200",
        undated_url: "yesterday",
    }
    patches_df = create_df(
        spark,
        "url string, patch string",
        [(url, f"From x\nDate: {date}\n\n") for url, date in dates.items()],
    )
    lead_times_df = fix_lead_times(
        parse_cve_table(samples.tree(spark, files)), patches_df
    )
    assert rows(lead_times_df, "cve_id", "commits", "dated_commits", "lead_days") == [
        (samples.cve_id(1), 3, 2, 0.5),
        (samples.cve_id(2), 1, 1, -2.5),
        (samples.cve_id(3), 1, 0, None),
    ]


def test_calls_added_by_only_one_commit_are_not_paired(spark):
    def make_calls(prefix: str) -> list[str]:
        return [f"{prefix}{i}();\n" for i in range(10_000)]

    names = ["a", "b", "c"]
    tables = samples.collection(
        spark,
        cve=[{"cve_id": "x", "problem_types": ["CWE-1"]}],
        repository=[{"cve_id": "x", "url": name} for name in names],
        patches=[{"url": name, "file_id": name, "file_pos": 0} for name in names],
        hunks=[
            {
                "file_id": name,
                "removed_lines": make_calls("old"),
                "added_lines": ["ok()", *make_calls(name)],
            }
            for name in names
        ],
    )
    assert rows(
        replaced_calls(tables).groupBy("new_call", "commits", "cves").count()
    ) == [("ok", 3, 1, 10_000)]
