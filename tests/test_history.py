from collections import defaultdict

import pyarrow.parquet as pq

from patchmine.plans.history import HISTORY, build_history, tree_at
from patchmine.queries.records import build_cve_history
from tests import samples
from tests.helpers import rows
from tests.samples import change, commit_url, path, record

A, B = commit_url("a"), commit_url("b")


def test_versions_are_closed_only_by_content_changes_and_deletes(spark, store):
    original = record(1, B + "#part", A, commit_url("a", "some/fork"))
    # The third change is intentionally truncated JSON.
    changes = [
        change(seq, path(1), content)
        for seq, content in enumerate([original, original, "{", None, None, "{"], 1)
    ]
    feed_df = samples.feed(
        spark, *reversed(changes), changes[2], change(7, "cves/delta.json", original)
    )
    history_df = build_history(
        store, samples.tree(spark, {path(1): original}), feed_df
    ).read(HISTORY)
    assert rows(
        history_df, "version_no", "from_seq", "to_seq", "status", "commit_urls"
    ) == [
        (1, None, 3, "ok", [A, B]),
        (2, 3, 4, "malformed", []),
        (3, 6, None, "malformed", []),
    ]
    assert [rows(tree_at(history_df, seq), "content") for seq in (2, 3, 4, 6)] == [
        [(original,)],
        [("{",)],
        [],
        [("{",)],
    ]


def test_validity_intervals_match_change_feed_replay(spark, data_root, monkeypatch):
    monkeypatch.setattr("patchmine.plans.history._PERIODS", 3)
    data_dir = data_root / "sf0.01"
    versions = defaultdict(list)
    current_content = {}
    tree, feed = (
        pq.read_table(data_dir / f"{name}.parquet")
        for name in ("raw_cve", "cve_changes")
    )
    for row in tree.to_pylist() + feed.sort_by("seq").to_pylist():
        file_path, boundary = row["path"], [row.get("seq"), row.get("changed_at")]
        content = None if row.get("change_type") == "deleted" else row["content"]
        if (
            file_path.endswith(".json")
            and "CVE" in file_path
            and content != current_content.get(file_path)
        ):
            if current_content.get(file_path) is not None:
                versions[file_path][-1][2:] = boundary
            if content is not None:
                versions[file_path].append([*boundary, None, None])
            current_content[file_path] = content
    expected = [
        (file_path, version_no, *interval)
        for file_path in sorted(versions)
        for version_no, interval in enumerate(versions[file_path], 1)
    ]
    columns = ("path", "version_no", "from_seq", "valid_from", "to_seq", "valid_to")
    assert rows(build_cve_history(spark, str(data_dir)), *columns) == expected
