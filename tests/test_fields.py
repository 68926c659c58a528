import json

from patchmine.operators import fields
from patchmine.operators.records import parse_cve_table
from patchmine.plans import wide_table
from patchmine.plans.wide_table import (
    WIDE,
    build_wide_table,
    collect_wide_table,
    refresh_wide_table,
)
from patchmine.sources.store import Store
from tests import samples
from tests.helpers import list_data_files, create_df, rows, unreadable
from tests.samples import change, commit_url, path, record

URL = commit_url("a")


def wide_rows(snapshot):
    table = snapshot.read(WIDE)
    return sorted(table.dtypes), rows(table, *sorted(table.columns))


def test_objects_are_flattened_to_any_depth(spark):
    nested = "bottom"
    for _ in range(60):
        nested = {"k": nested}
    custom_fields = {
        "build.id": 7,
        "ok": False,
        "text": "{}",
        "digits": "1",
        "none": None,
        "empty": {},
        "l": [{"a": 1}],
    }
    content = record(
        1, URL, x=custom_fields, deep=nested, x_legacyV4={"a": 1}, y={"x.legacy": 1}
    )
    flat_df = fields.flatten_fields(
        parse_cve_table(samples.tree(spark, {"a.json": content}))
    )
    assert rows(flat_df.filter("name != 'references'").drop("path")) == [
        ("cna", "deep" + "_k" * 60, "string", "bottom", None, None, None),
        ("cna", "x_build_id", "number", None, 7.0, None, None),
        ("cna", "x_digits", "string", "1", None, None, None),
        ("cna", "x_l", "array", None, None, 1, '[{"a":1}]'),
        ("cna", "x_ok", "boolean", "false", None, None, None),
        ("cna", "x_text", "string", "{}", None, None, None),
        ("metadata", "cveId", "string", "CVE-2020-0000001", None, None, None),
    ]


def test_metric_entries_keep_repeated_families(spark):
    metrics = [
        {"format": "CVSS", "v": {"score": 1, "gone": None}},
        5,
        {"v": {"score": 2.5, "more": {"a": True}}},
    ]
    invalid_metrics = [None, "", "{}", '{"v": 1}', '[{"v": 1}', '[{"v": 1}] junk']
    cves = [("A", json.dumps(metrics)), *[("B", text) for text in invalid_metrics]]
    assert rows(
        fields.metric_entries(create_df(spark, "cve_id string, metrics string", cves))
    ) == [
        ("A", 0, "format", "string", "CVSS", None, None),
        ("A", 0, "v_score", "number", None, 1.0, None),
        ("A", 2, "v_more", "object", None, None, '{"a":true}'),
        ("A", 2, "v_score", "number", None, 2.5, None),
    ]


def test_metric_scores_use_first_numeric_value_not_max(spark):
    metrics = [
        {"cvssV3_1": {"baseScore": score}} for score in (None, "9.9", 5, 8.1)
    ] + [{"CVSSV2_0": {"baseScore": 1}}]
    scores_df = fields.with_metric_scores(
        create_df(spark, "metrics string", [(json.dumps(metrics),)])
    )
    assert rows(scores_df, "score_v3_1", "score_v2_0") == [(5.0, None)]


def test_wide_table_columns(spark, store):
    metrics = [{"cvss": {"score": 1}}, {"cvss": {"score": 2}}]
    files = {
        path(1): record(
            1,
            URL,
            metadata={"state": "a"},
            STATE="b",
            title="t",
            metrics=metrics,
            descriptions=[],
        ),
        path(2): record(
            2,
            URL,
            source={"id": 1},
            source_id=2,
            Note="x",
            note=True,
            path="p",
            **{"a b`": 1},
        ),
        path(3): record(
            3, URL, source={"id": 3}, nothing=None, impacts={"capecId": "C"}
        ),
    }
    snapshot = build_wide_table(store, samples.tree(spark, files))
    sparse_columns = [
        "state",
        "meta_state",
        "meta_title",
        "metrics",
        "cvss_score",
        "Note",
        "note",
        "path",
        "a b`",
    ]
    expected = {
        "cveId": 3,
        "references": 3,
        **dict.fromkeys([*sparse_columns, "impacts", "impacts_capecId"], 1),
    }
    assert dict(rows(wide_table.wide_column_counts(snapshot))) == expected
    assert snapshot.report["repeated_names"] == ["source_id"]
    assert rows(
        snapshot.read(WIDE).filter("meta_title = 't'"), "cvss_score", "references"
    ) == [(1.0, [URL])]


def test_incremental_refresh_matches_full_rebuild(spark, store, tmp_path):
    files = {
        path(1): record(1, URL, a={"b": 1}, size=1),
        path(2): record(2, URL, a={"b": 2}, a_b=3),
    }
    initial = build_wide_table(store, samples.tree(spark, files))

    new_key_batch = samples.feed(spark, change(1, path(3), record(3, URL, fresh="x")))
    extended = refresh_wide_table(store, new_key_batch)
    assert extended.folders(WIDE)[0] == initial.folders(WIDE)[0]
    assert rows(extended.read(WIDE), "fresh") == [(None,), (None,), ("x",)]
    assert refresh_wide_table(store, new_key_batch).version == extended.version

    # Remove the a_b name collision, change a column's type, and add a column whose name differs only in case.
    files = {path(1): files[path(1)], path(3): record(3, URL, size="large", Size=2)}
    batch = samples.feed(
        spark, change(2, path(2), None), change(3, path(3), files[path(3)])
    )
    evolved = refresh_wide_table(store, batch)
    rebuilt = build_wide_table(
        Store(spark, str(tmp_path / "rebuilt")), samples.tree(spark, files)
    )
    assert wide_rows(evolved) == wide_rows(rebuilt)
    assert "a_b" in evolved.read(WIDE).columns


def test_wide_table_supports_thousands_of_columns(spark, store):
    key_values = {f"key{i}": i for i in range(6000)}
    build_wide_table(
        store,
        samples.tree(
            spark, {path(1): record(1, URL, **key_values), path(2): record(2, URL)}
        ).coalesce(1),
    )
    refreshed = refresh_wide_table(
        store, samples.feed(spark, change(1, path(2), record(2, URL, key0=5, more="x")))
    )
    first, second = refreshed.read(WIDE).toArrow().sort_by("path").to_pylist()
    assert {key: first[key] for key in key_values} == key_values
    assert (first["more"], second["more"], second["key0"], second["key5999"]) == (
        None,
        "x",
        5,
        None,
    )


def test_incremental_collect_from_checkout_matches_full_rebuild(spark, store, tmp_path):
    ignored_files = {"cves/cve-lower.json": record(9, URL, old=1)}
    files = {
        path(1): record(1, URL, a={"b": 1}),
        path(2): record(2, URL, a={"b": 2}, a_b=3),
        path(3): record(3, URL),
    }
    before = collect_wide_table(store, samples.tree(spark, {**files, **ignored_files}))
    files = {
        path(1): files[path(1)],
        path(3): record(3, URL, title="t"),
        path(4): record(4, URL),
        path(5): record(5),
    }
    after = collect_wide_table(store, samples.tree(spark, files))
    rebuilt = build_wide_table(
        Store(spark, str(tmp_path / "rebuilt")),
        samples.tree(spark, {**files, **ignored_files}),
    )
    assert wide_rows(after) == wide_rows(rebuilt)
    assert rows(wide_table.wide_row_changes(before, after).drop("cve_id")) == [
        (path(1), "kept", ["a_b", "cveId", "references"]),
        (path(3), "updated", ["cveId", "meta_title", "references"]),
        (path(4), "inserted", ["cveId", "references"]),
        ("cves/cve-lower.json", "kept", ["cveId", "old", "references"]),
    ]
    assert (
        collect_wide_table(store, samples.tree(spark, files)).version == after.version
    )


def test_numeric_literals_in_arrays_are_preserved(spark):
    raw_json = '[1e999,{"é":[0.10,true]},"1e999",null]'
    content = record(1, URL, odd="here").replace('"here"', raw_json)
    flat_df = fields.flatten_fields(
        parse_cve_table(samples.tree(spark, {"a.json": content}))
    )
    assert rows(flat_df.filter("name = 'odd'"), "json_value") == [(raw_json,)]


def test_refresh_updates_column_counts_without_reading_unchanged_partitions(
    spark, store, tmp_path
):
    unchanged_files = {
        f"cves/2001/CVE-2001-000{i}.json": record(i, URL, size=i) for i in range(3)
    }
    initial = build_wide_table(
        store,
        samples.tree(
            spark, {**unchanged_files, path(7): record(7, URL, size=7, flag=True)}
        ),
    )
    edits = {path(7): record(7, URL, note="x"), path(8): record(8, URL, flag=False)}
    with unreadable(
        file for file in list_data_files(store.root) if "_bucket=2001" in str(file)
    ):
        refreshed = refresh_wide_table(
            store, samples.feed(spark, *(change(1, *edit) for edit in edits.items()))
        )
    rebuilt = build_wide_table(
        Store(spark, str(tmp_path / "rebuilt")),
        samples.tree(spark, {**unchanged_files, **edits}),
    )
    assert rows(refreshed.read(wide_table.COLUMNS)) == rows(
        rebuilt.read(wide_table.COLUMNS)
    )
    assert (
        wide_rows(refreshed) == wide_rows(rebuilt)
        and refreshed.folders(WIDE)[0] == initial.folders(WIDE)[0]
    )


def test_column_is_dropped_without_rewrite_and_can_be_readded_with_new_type(
    spark, store
):
    files = {path(1): record(1, URL, size=1), path(2): record(2, URL, size=2, rare="x")}
    initial = build_wide_table(store, samples.tree(spark, files))
    with unreadable(list_data_files(f"{store.root}/{WIDE}")):
        after_drop = refresh_wide_table(
            store, samples.feed(spark, change(1, path(2), record(2, URL, size=3)))
        )
    assert sorted(after_drop.read(WIDE).columns) == [
        "cveId",
        "path",
        "references",
        "size",
    ]
    assert rows(after_drop.read(WIDE), "size") == [(1.0,), (3.0,)]

    after_readd = refresh_wide_table(
        store, samples.feed(spark, change(2, path(1), record(1, URL, Rare=True)))
    )
    assert rows(after_readd.read(WIDE), "path", "Rare", "size") == [
        (path(1), True, None),
        (path(2), None, 3.0),
    ]
