"""Tests for retrying rejected commits, checked against the recorded responses parsed in plain Python."""

import codecs
import re

import pyarrow.parquet as pq

from patchmine.plans.collect import collect
from patchmine.plans.fetch import make_table_text_provider
from patchmine.plans.refresh import refetch_rejected
from patchmine.queries.collection import retry_rejected_commits
from tests import samples
from tests.helpers import rows
from tests.samples import commit_url, make_single_file_diff, path, record
from tests.test_fetch import recording


def file_paths(diff: str) -> list[str]:
    """Return the target path of each file in a diff.

    Renames and copies state their target explicitly. Otherwise the two paths in the ``diff --git`` header have
    the same length, so the target is the second half of the header.
    """
    paths = []
    for section in re.split(r"(?m)^diff --git ", diff)[1:]:
        header = section.partition("\n")[0]
        rename_match = re.search(r"(?m)^(?:rename|copy) to (.*)", section)
        target = (
            rename_match[1]
            if rename_match
            else header[len(header) // 2 + 1 :].replace("b/", "", 1)
        )
        paths.append(
            codecs.escape_decode(target[1:-1].encode())[0].decode()
            if target.startswith('"')
            else target
        )
    return paths


def test_recovered_commits_use_earliest_successful_response(spark, data_root):
    data_dir = data_root / "sf0.1"
    attempts = pq.read_table(data_dir / "retry_responses.parquet").to_pylist()
    attempts.sort(key=lambda row: (row["fetched_at"], row["response_id"]), reverse=True)
    responses = {row["request_url"]: row for row in attempts if row["status"] == 200}
    recovered_count = 0
    for url, old_status, new_status, message, paths, hunk_count in rows(
        retry_rejected_commits(spark, str(data_dir))
    ):
        assert (
            (new_status == "ok")
            == bool(paths)
            == (message is not None)
            >= (old_status == "ok")
        )
        if old_status != new_status == "ok":
            diff = responses[f"{url}.diff"]["body"].decode(
                responses[f"{url}.diff"]["charset"] or "utf-8"
            )
            assert (paths, hunk_count) == (file_paths(diff), diff.count("\n@@ -"))
            recovered_count += 1
    assert recovered_count > 100


def test_refetch_requests_only_rejected_commits_and_is_idempotent(spark, store):
    valid_url, recovered_url, html_url = map(commit_url, "abc")
    tree_df = samples.tree(
        spark,
        {
            path(1): record(1, valid_url, recovered_url, html_url),
            path(2): record(2, valid_url)[:-1],
        },
    )
    collect(
        store,
        tree_df,
        make_table_text_provider(
            samples.create_commit_text_df(
                spark, {valid_url: make_single_file_diff("a.c")}
            )
        ),
    )
    rename_diff = b'diff --git "a/caf\\303\\251 b/x.c" b/y b/z.c\nrename from "caf\\303\\251 b/x.c"\nrename to y b/z.c\n'
    provider = recording(
        spark,
        (f"{recovered_url}.diff", 200, None, rename_diff, 0),
        (f"{html_url}.diff", 200, None, b"<p>", 0),
    )
    requested_urls = []

    after = refetch_rejected(
        store, lambda urls: requested_urls.extend(rows(urls)) or provider(urls)
    )
    assert requested_urls == [(recovered_url,), (html_url,)]
    files = rows(after.read("patch_collection"), "source_file", "file_path")
    assert files == [("a/a.c", "a.c"), ("a/café b/x.c", "y b/z.c")]
    assert rows(after.read("rejects")) == [
        ("diff", html_url, "no_file"),
        ("record", path(2), "malformed"),
    ]
    assert refetch_rejected(store, provider).version == after.version
