from pyspark.sql.functions import expr, lit

from patchmine.analytics.overview import audit
from patchmine.plans import maintenance
from patchmine.plans.combine import extract_languages, merge_collections
from patchmine.schemas import CVE
from patchmine.sources.store import save_table
from tests import samples
from tests.helpers import create_df, rows
from tests.samples import change, commit_url, cve_id, path, record


def create_collection_with_duplicates(spark):
    def make_link(cve, url, ref_pos=0):
        return {
            "cve_id": cve,
            "commit_hash": url[-1],
            "url": url,
            "reference_url": url,
            "ref_pos": ref_pos,
        }

    def make_hunk(file_id, **overrides):
        defaults = {
            "source_length": 1,
            "target_length": 2,
            "removed_lines": [],
            "added_lines": ["x\n"],
        }
        return {"file_id": file_id, "hunk_pos": 0, **defaults, **overrides}

    files = [
        ("f2", "u1"),
        ("f1", "u1"),
        ("f3", "u2"),
        ("f4", "fork/u1"),
        ("f5", "uncited"),
    ]
    return samples.collection(
        spark,
        cve=[{"cve_id": "A"}, {"cve_id": "B"}],
        repository=[
            make_link("A", "u1"),
            make_link("A", "u1"),
            make_link("A", "fork/u1", 3),
            make_link("A", "u3"),
            make_link("gone", "u2"),
        ],
        patches=[
            {"file_id": file_id, "url": url, "file_pos": 0} for file_id, url in files
        ],
        hunks=[
            make_hunk("f1"),
            make_hunk("f2", target_length=9),
            make_hunk("f3", added_lines=None),
            make_hunk("lost"),
        ],
    )


def test_audit_counts_each_integrity_violation(spark):
    assert dict(rows(audit(create_collection_with_duplicates(spark)))) == {
        "cve_without_link": 1,
        "link_without_cve": 1,
        "repeated_link": 2,
        "link_without_file": 1,
        "file_without_link": 1,
        "repeated_file": 1,
        "hunk_without_file": 1,
        "hunk_lengths_disagree": 2,
    }


def test_compaction_is_idempotent(spark, store):
    first_run = maintenance.compact(create_collection_with_duplicates(spark), store)
    assert first_run.report == {
        "cve": {"before": 2, "after": 2},
        "repository": {"before": 5, "after": 2},
        "patch_collection": {"before": 5, "after": 1},
        "hunk_collection": {"before": 4, "after": 1},
    }
    assert rows(first_run.collection().hunks, "file_id") == [("f1",)]
    second_run = maintenance.compact(first_run.collection(), store)
    assert list(map(rows, second_run.collection())) == list(
        map(rows, first_run.collection())
    )


def test_upsert_replaces_entire_rows_and_never_deletes(spark, store):
    existing_rows = [
        {"cve_id": cve_id(number), "state": "OLD", "meta_title": "old"}
        for number in (1, 2)
    ]
    save_table(
        store,
        CVE,
        samples.stored(spark, "cve", existing_rows).withColumn("own_note", lit("old")),
    )
    url = commit_url("a")
    changes_df = samples.feed(
        spark,
        change(1, path(1), record(1, url, title="first")),
        change(2, path(1), record(1, url, title="second")),
        change(3, path(1), record(1, title="no longer gated")),
        change(4, path(2), None),
        change(5, path(3), record(3, url)),
    )
    expected = [
        (cve_id(1), None, "second"),
        (cve_id(2), "OLD", "old"),
        (cve_id(3), None, None),
    ]
    for expected_report in (
        {"updated": 1, "inserted": 1},
        {"updated": 2, "inserted": 0},
    ):
        merged = maintenance.upsert_cves(store, changes_df)
        assert (
            rows(merged.read(CVE), "cve_id", "state", "meta_title"),
            merged.report,
        ) == (expected, expected_report)
        assert rows(merged.read(CVE), "own_note") == [(None,), (None,), ("old",)]


def test_drops_only_all_null_columns(spark, store):
    tables = {
        "some": create_df(
            spark,
            "`a.b` string, gone int, list array<int>",
            [("", None, None), (None, None, [])],
        ),
        "none": create_df(spark, "gone int", [(None,)]),
    }
    result = maintenance.drop_empty_columns(tables, store)
    assert (
        result.read("some").columns == ["a.b", "list"]
        and result.read("some").count() == 2
    )
    assert "none" not in result


def test_language_extract_is_self_contained_and_idempotent(spark, store):
    tables = create_collection_with_duplicates(spark)
    patches_df = tables.patches.withColumn(
        "programming_language", expr("if(file_id = 'f4', 'Go', 'C')")
    )
    first_run = extract_languages(tables._replace(patches=patches_df), "C", store)
    cves_df, links_df, files_df, hunks_df = first_run.collection()
    assert all(
        rows(df, "file_id") == [("f1",), ("f3",)]
        for df in (files_df, hunks_df, first_run.read("fix_pairs"))
    )
    assert (rows(cves_df, "cve_id"), rows(links_df, "cve_id")) == (
        [("A",)],
        [("A",), ("A",), ("gone",)],
    )
    second_run = extract_languages(first_run.collection(), ["C"], store)
    assert list(map(rows, second_run.collection())) == list(
        map(rows, first_run.collection())
    )


def test_merge_takes_each_cve_and_commit_from_one_source_and_resolves_file_id_collisions(
    spark, store
):
    def make_collection(name, links, files):
        return samples.collection(
            spark,
            cve=[{"cve_id": cve, "state": name} for cve in dict(links)],
            repository=[
                {"cve_id": cve, "commit_hash": url, "url": url}
                for cve, url in links
                if url
            ],
            patches=[
                {"file_id": file_id, "url": url, "file_pos": 0}
                for file_id, url in files
            ],
            hunks=[
                {"file_id": file_id, "hunk": f"{name} {url}"} for file_id, url in files
            ],
        )

    old = make_collection(
        "old",
        [("A", "a"), ("B", "b"), ("B", "shared")],
        [("f1", "a"), ("f2", "b"), ("f3", "shared")],
    )
    new = make_collection("new", [("A", None), ("C", "shared")], [("f2", "shared")])
    merged = merge_collections(old, new, store).collection()
    assert rows(merged.cve, "cve_id", "state") == [
        ("A", "new"),
        ("B", "old"),
        ("C", "new"),
    ]
    assert rows(merged.repository, "cve_id", "url") == [
        ("B", "b"),
        ("B", "shared"),
        ("C", "shared"),
    ]
    patch_hunks_df = merged.patches.join(
        merged.hunks.select("file_id", "hunk"), "file_id", "full"
    )
    assert rows(patch_hunks_df, "url", "hunk") == [
        ("b", "old b"),
        ("shared", "new shared"),
    ]
    assert list(map(rows, merge_collections(merged, new, store).collection())) == list(
        map(rows, merged)
    )
