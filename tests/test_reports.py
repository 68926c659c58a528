"""Tests for rankings, yearly statistics and change detection, using inputs small enough to verify by hand."""

from patchmine.analytics import overview, rankings, sizes, trends
from patchmine.operators import changes, citations, frames, links
from patchmine.plans.collect import collect
from patchmine.plans.fetch import make_table_text_provider
from tests import samples
from tests.helpers import create_df, rows
from tests.samples import (
    change,
    commit_url,
    cve_id,
    make_single_file_diff,
    path,
    record,
)


def test_cwe_rankings(spark):
    cwe_lists = [
        ["CWE-20", "CWE-125"],
        ["CWE-125", None, "CWE-20"],
        ["CWE-9", "CWE-9"],
        None,
        None,
        [],
        ["unknown"],
    ]
    cve_rows = [(cve_id(number), cwes) for number, cwes in enumerate(cwe_lists)] + [
        ("CVE-x-1", ["CWE-9", "CWE-9"])
    ]
    cves_df = create_df(
        spark,
        "cve_id string, problem_types array<string>",
        [*cve_rows, ("CVE-2021-1", ["CWE-20"])],
    )
    expected_top_lists = [
        (1, "CWE-9,CWE-9", 2),
        (2, "None", 2),
        (3, "", 1),
        (4, "CWE-125,CWE-20", 1),
    ]
    assert rows(rankings.top_cwe_lists(cves_df, 4)) == expected_top_lists
    assert rows(rankings.top_cwes(cves_df)) == [
        (1, "CWE-20", 3),
        (2, "CWE-125", 2),
        (3, "CWE-9", 2),
    ]
    assert rows(rankings.top_cwes_per_year(cves_df, 2)) == [
        (2020, 1, "CWE-125", 2, 200 / 3),
        (2020, 2, "CWE-20", 2, 200 / 3),
        (2021, 1, "CWE-20", 1, 100),
    ]


def test_repositories_are_ranked_by_link_count_with_shares_relative_to_top_n(spark):
    repos = ["https://h/b/x"] * 3 + ["https://h/c/x", "https://h/a/x"]
    repository_df = create_df(
        spark, "cve_id string, repo string", [("A", repo) for repo in repos]
    )
    assert rows(rankings.top_repositories(repository_df, 2)) == [
        (1, "https://h/b/x", "b/x", "x", 3, 75),
        (2, "https://h/a/x", "a/x", "x", 1, 25),
    ]
    assert rows(rankings.top_repositories_with_cves(repository_df, 1)) == [
        (1, "https://h/b/x", 3, 1, 100)
    ]


def test_language_rankings_by_file_citation_and_year(spark):
    link_rows = [
        ("CVE-2019-1", "u"),
        ("CVE-2019-1", "u"),
        ("CVE-2021-1", "u"),
        ("CVE-2021-2", "v"),
        ("CVE-2021-3", "none"),
    ]
    files = [("f1", "u", "Go"), ("f2", "v", "C"), ("f3", "uncited", "C")]
    tables = samples.collection(
        spark,
        repository=[{"cve_id": cve, "url": url} for cve, url in link_rows],
        patches=[
            {
                "file_id": file_id,
                "url": url,
                "file_pos": 0,
                "programming_language": lang,
            }
            for file_id, url, lang in files
        ],
        hunks=[
            {"file_id": file_id, "programming_language": lang}
            for file_id, _, lang in [*files, files[1]]
        ],
    )
    assert rows(rankings.top_patch_languages(tables.patches)) == [
        (1, "C", 2),
        (2, "Go", 1),
    ]
    assert rows(rankings.top_cited_patch_languages(tables)) == [
        (1, "Go", 2),
        (2, "C", 1),
    ]
    assert rows(rankings.top_cited_hunk_languages(tables)) == [
        (1, "C", 2, 50),
        (2, "Go", 2, 50),
    ]
    shares = rows(trends.language_share_by_year(tables.repository, tables.patches))
    assert shares == [
        (2019, "Go", 1, 100, 1),
        (2021, "C", 1, 50, 1),
        (2021, "Go", 1, 50, 2),
    ]


def test_yearly_report_includes_years_present_in_only_one_input(spark):
    tree_df = samples.tree(
        spark,
        dict.fromkeys(
            ["a/CVE-2018-1.json", "cve-2020-1.json", "CVE-2020-2.json", "x.json"], ""
        ),
    )
    cves_df = create_df(
        spark, "cve_id string", [("CVE-2020-9",), ("CVE-2022-1",), ("CVE-x-1",)]
    )
    assert rows(trends.yearly_report(tree_df, cves_df)) == [
        (2018, 1, 0, 0),
        (2020, 2, 1, 50),
        (2022, 0, 1, None),
    ]


def test_collection_funnel_and_summaries(spark, store):
    complete_url, no_hunks_url, missing_url = map(commit_url, "abc")
    references = [
        (),
        ("https://tracker.example/commit",),
        (missing_url,),
        (no_hunks_url,),
        (complete_url, no_hunks_url, missing_url),
    ]
    tree_df = samples.tree(
        spark,
        {path(number): record(number, *urls) for number, urls in enumerate(references)},
    )
    texts_df = samples.create_commit_text_df(
        spark,
        {
            complete_url: make_single_file_diff("a.c", 2),
            no_hunks_url: make_single_file_diff("b.c", 0),
        },
    )
    assert rows(overview.collection_funnel(tree_df, texts_df)) == [
        (2020, 5, 4, 3, 2, 1)
    ]
    tables = collect(store, tree_df, make_table_text_provider(texts_df)).collection()
    per_cve = rows(
        citations.cve_summary(tables), "path", "links", "commits", "files", "hunks"
    )
    assert [row[1:] for row in per_cve] == [
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (1, 1, 1, 0),
        (3, 2, 2, 2),
    ]
    per_commit = rows(citations.commit_summary(tables))
    assert per_commit == [
        (complete_url, 1, 1, 2, cve_id(4)),
        (no_hunks_url, 2, 1, 0, cve_id(3)),
        (missing_url, 2, 0, 0, cve_id(2)),
    ]


def test_detects_changes_between_checkouts_and_in_feed(spark):
    old = {"same": "1", "CVE-a.json": "1", "gone": "1"}
    new = {"same": "1", "CVE-a.json": "", "cve-b.json": "2"}
    assert rows(
        changes.snapshot_changes(samples.tree(spark, old), samples.tree(spark, new))
    ) == [
        ("CVE-a.json", "modified", "", True),
        ("cve-b.json", "added", "2", False),
        ("gone", "deleted", None, False),
    ]
    feed_df = samples.feed(
        spark,
        change(5, path(1), None),
        *[change(2, path(1), "x")] * 2,
        change(9, "delta.json", "x")
    )
    assert rows(changes.latest_changes_with_versions(feed_df)) == [
        (path(1), 5, "deleted", None, 2)
    ]


def test_link_deduplication_batch_union_table_shapes_and_word_counts(spark):
    link_rows = [
        {"cve_id": "A", "commit_hash": commit_hash, "ref_pos": pos}
        for commit_hash, pos in zip("aaA", (4, 2, 7))
    ]
    deduped_df = links.dedupe_links(samples.stored(spark, "repository", link_rows))
    assert rows(deduped_df, "commit_hash", "ref_pos", "copies") == [
        ("A", 7, 1),
        ("a", 2, 2),
    ]

    tables = {
        "one": create_df(spark, "a int, b int", [(1, 2), (1, 2)]),
        "two": create_df(spark, "c int, a int", [(3, 4)]),
    }
    assert rows(frames.union_batches(tables)) == [
        ("one", 1, 2, None),
        ("one", 1, 2, None),
        ("two", 4, None, 3),
    ]
    assert rows(frames.get_table_shapes(tables)) == [("one", 2, 2), ("two", 1, 2)]

    hunks_df = samples.stored(
        spark,
        "hunks",
        [{"added_lines": lines} for lines in (["a b"], ["a", "b"], ["a b c"], None)],
    )
    counts = rows(
        sizes.word_count_distribution(sizes.trimmed_word_frequencies(hunks_df))
    )
    assert counts == [
        ("added_lines", 0, 1),
        ("added_lines", 2, 2),
        ("removed_lines", 0, 4),
    ]
