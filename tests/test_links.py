from patchmine.operators import links
from tests.helpers import create_df, rows

CVE_SCHEMA = "path string, cve_id string, reference_urls array<string>"

# Maps each URL to its expected (vcs, repo, commit_hash, safe to fetch). The repositories are fictitious.
URL_CASES = {
    "https://github.com/o/r/commit/abc1234": (
        "GitHub",
        "https://github.com/o/r",
        "abc1234",
        True,
    ),
    "HTTPS://github.com/o/r/commit/ABC1234?w=1#d": (
        "GitHub",
        "https://github.com/o/r",
        "ABC1234",
        True,
    ),
    "https://github.com/o;1/r/commit/abc1234;v=a;b": (
        "GitHub",
        "https://github.com/o;1/r",
        "abc1234",
        True,
    ),
    "https://github.com/o/r/commit/abc1234.patch": (
        "GitHub",
        "https://github.com/o/r",
        "abc1234.patch",
        False,
    ),
    "https://github.com/o/r/commit/abc1234 (fix)": (
        "GitHub",
        "https://github.com/o/r",
        "abc1234 (fix)",
        False,
    ),
    "https://github.com/o/r/commit/abc1234\n": (
        "GitHub",
        "https://github.com/o/r",
        "abc1234\n",
        False,
    ),
    "https://github.com/o/r/commit/": ("GitHub", "https://github.com/o/r", "", False),
    "https://github.com/o/r/pull/1/commits/abc1234": (
        "GitHub",
        "https://github.com/o/r",
        None,
        False,
    ),
    "https://github.com//": ("GitHub", "https://github.com//", None, False),
    "https://github.com/o?next=/r/commit/abc1234": ("GitHub", None, None, False),
    "https://github.com.test/o/r/commit/abc1234": (
        "GitHub",
        "https://github.com.test/o/r",
        "abc1234",
        False,
    ),
    "https://gitlab.com/g/p/-/commit/abc1234": (
        "GitLab",
        "https://gitlab.com/g/p",
        "abc1234",
        True,
    ),
    "https://gitlab.com/g/p/commit/abc1234": (
        "GitLab",
        "https://gitlab.com/g/p",
        None,
        False,
    ),
    "https://gitlab.com/g/p/-/issues/1234567": (
        "GitLab",
        "https://gitlab.com/g/p",
        "1234567",
        False,
    ),
    "https://gitlab.com/g/sub/p/-/commit/abc1234": (
        "GitLab",
        "https://gitlab.com/g/sub",
        "commit",
        False,
    ),
    "https://bitbucket.org/o/r/commits/abc1234": (
        "Bitbucket",
        "https://bitbucket.org/o/r",
        "abc1234",
        True,
    ),
    "https://GitHub.com/o/r/commit/abc1234": (None, None, None, False),
    "https://example.org/github.com/r/commit/abc1234": (None, None, None, False),
    "github.com/o/r/commit/abc1234": (None, None, None, False),
    None: (None, None, None, False),
}


def create_url_cases_df(spark):
    return create_df(
        spark,
        CVE_SCHEMA,
        [("p", str(index), [url]) for index, url in enumerate(URL_CASES)],
    )


def test_urls_are_parsed_into_vcs_repo_and_commit_hash(spark):
    parsed_rows = rows(
        links.split_references(create_url_cases_df(spark)),
        "reference_url",
        "vcs",
        "repo",
        "commit_hash",
    )
    assert {row[0]: row[1:] for row in parsed_rows} == {
        url: expected[:3] for url, expected in URL_CASES.items()
    }


def test_strict_links_keep_only_valid_commit_urls_on_allowed_hosts(spark):
    safe_rows = rows(
        links.extract_strict_links(create_url_cases_df(spark)), "reference_url"
    )
    assert {url for (url,) in safe_rows} == {
        url for url, expected in URL_CASES.items() if expected[3]
    }


def test_deduplication_keeps_first_reference_per_cve_and_commit_hash(spark):
    origin = "https://github.com/o/r/commit/abc1234"
    fork = "https://github.com/fork/r/commit/abc1234"
    cves = [
        ("b", "A", [origin]),
        ("a", "A", [None, fork + "#top", origin]),
        ("c", "B", [origin]),
        ("d", "C", None),
    ]
    assert rows(
        links.extract_commit_links(create_df(spark, CVE_SCHEMA, cves)),
        "cve_id",
        "ref_pos",
        "url",
    ) == [
        ("A", 1, fork),
        ("B", 0, origin),
    ]


def test_unsafe_references_are_filtered_before_deduplication(spark):
    urls = [
        "https://github.com.test/o/r/commit/abc1234",
        "https://github.com/o/r/commit/abc1234",
    ]
    assert rows(
        links.extract_strict_links(create_df(spark, CVE_SCHEMA, [("p", "A", urls)])),
        "ref_pos",
    ) == [(1,)]


def test_link_changes_ignore_reordering(spark):
    a, b, c, d = (f"https://github.com/o/r/commit/{digit}" for digit in "abcd")
    old_df, new_df = (
        create_df(spark, CVE_SCHEMA, [("p", "A", urls)])
        for urls in ([a, b, c], [d, b + "#x", a])
    )
    assert rows(links.link_changes(old_df, new_df)) == [
        ("A", "b", "rewritten", b, b + "#x"),
        ("A", "c", "removed", c, None),
        ("A", "d", "added", None, d),
    ]
