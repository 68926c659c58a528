"""Tests for partitioned tables bucketed by ID range, including which files a merge reads and writes."""

import random
import re
from pathlib import Path

import pytest

from patchmine.functions.identifiers import id_range
from patchmine.plans.maintenance import compact_store
from patchmine.sources import store as store_module
from patchmine.sources import tables
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.store import Store
from tests.helpers import (
    list_data_files,
    evaluate,
    create_df,
    rows,
    settings,
    unreadable,
)

LAYOUT = {"partition_by": ["id_year"], "bucket_by": "cve_id"}


def cves(spark, state: str):
    """Return 2,000 CVE IDs for each of three years, spanning two buckets per year."""
    ids_df = spark.range(6_000).selectExpr(
        "int(2020 + id % 3) AS id_year", "id div 3 * 100 AS number"
    )
    return ids_df.selectExpr(
        "format_string('CVE-%d-%04d', id_year, number) AS cve_id",
        "id_year",
        f"'{state}' AS state",
    )


def get_bucket_ids(files) -> set[str]:
    return {Path(file).parent.name.removeprefix("_bucket=") for file in files}


def test_id_range_matches_for_ids_and_their_paths(spark):
    expected_ranges = {
        "CVE-2024-0001": 2024000,
        "CVE-2024-300001": 2024003,
        "cves/2020-21/300xxx/CVE-2024-300001.json": 2024003,
        "CVE-2024-100300001": 2024003,
        "CVE-2024-" + "9" * 30: 0,
        "cves/delta.json": 0,
        None: 0,
    }
    assert evaluate(spark, id_range, expected_ranges) == list(expected_ranges.values())


def test_large_merge_rewrites_only_affected_buckets(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_BROADCAST_KEYS", 100)
    draft = store.draft()
    draft.replace("cve", cves(spark, "old"), **LAYOUT)
    initial_files = list_data_files(store.root)
    initial = draft.publish()

    draft = store.draft()
    updates_df = cves(spark, "new").filter(
        "cve_id LIKE 'CVE-2022-1__%00' AND length(cve_id) = 15"
    )
    draft.merge(
        "cve", updates_df.filter("cve_id NOT LIKE '%000'"), updates_df.select("cve_id")
    )
    merged = draft.publish()
    assert (
        not merged.tables["cve"].pending
        and merged.shapes("cve")["cve"]["rows"] == 5_900
    )
    assert rows(merged.read("cve").groupBy("state").count()) == [
        ("new", 900),
        ("old", 5_000),
    ]
    assert rows(initial.read("cve").select("state").distinct()) == [("old",)]

    assert store.unused_files(keep_versions=2) == []
    obsolete_files = store.unused_files(keep_versions=1)
    assert len(get_bucket_ids(initial_files)) == 6
    assert (
        get_bucket_ids(obsolete_files)
        == get_bucket_ids(list_data_files(merged.folders("cve")[-1]))
        == {"2022001"}
    )
    with unreadable(map(Path, obsolete_files)):
        assert len(rows(merged.read("cve"))) == 5_900


def test_merged_table_prunes_partitions_by_year_and_id_range(spark, store, capsys):
    draft = store.draft()
    updates_df = cves(spark, "new").filter("cve_id LIKE '%-0000'")
    draft.replace("cve", cves(spark, "old"), **LAYOUT)
    draft.merge("cve", updates_df, updates_df.select("cve_id"))
    year_df = draft.read("cve").filter("id_year = 2022")
    keys_df = cves(spark, "").filter("id_year = 2022").select("cve_id")
    year_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*\(id_year#\d+ = 2022\)", capsys.readouterr().out
    )

    range_filter = KeyFilter.of_ids(keys_df)
    assert range_filter.values is None and sorted(range_filter.id_ranges) == [
        2022000,
        2022001,
    ]
    with unreadable(
        file
        for file in list_data_files(store.root)
        if re.search("id_year=202[01]", str(file))
    ):
        assert rows(year_df.groupBy("state").count()) == [("new", 1), ("old", 1_999)]
        assert rows(draft.search("cve", range_filter).join(keys_df, "cve_id")) == rows(
            year_df
        )


@pytest.mark.parametrize("layout", [LAYOUT, {}])
def test_edge_case_merges_match_reference_across_compactions(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(store_module, "MAX_BROADCAST_KEYS", 3)
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    rng = random.Random(2)
    draft = Store(spark, str(tmp_path / "a store é%")).draft()
    ids = [
        "junk",
        "it's",
        *(
            f"CVE-{year}-{number}"
            for year in (2019, 2020)
            for number in (1, 2, 500_000)
        ),
    ]

    def generate_rows(count: int, step: int) -> list[tuple]:
        return [
            (rng.choice(ids), rng.choice([None, 2019, 2020]), step)
            for _ in range(count)
        ]

    schema, expected = "cve_id string, id_year int, step int", [
        *generate_rows(12, 0),
        (None, None, 0),
    ]
    draft.replace("t", create_df(spark, schema, expected), **layout)
    for step in range(1, 8):
        replaced_ids, new_rows = rng.sample(ids, 2), generate_rows(step % 3, step)
        draft.merge(
            "t",
            create_df(spark, schema, new_rows),
            create_df(spark, "cve_id string", zip(replaced_ids)),
        )
        expected = [row for row in expected if row[0] not in replaced_ids] + new_rows
        assert sorted(rows(draft.read("t")), key=str) == sorted(expected, key=str)
        assert (
            draft.shapes("t")["t"]["rows"] == len(expected)
            and len(draft.folders("t")) <= 3
        )


def test_manual_compaction_purges_deleted_rows_from_active_files(spark, store):
    draft = store.draft()
    draft.replace("cve", cves(spark, "old").filter("id_year = 2020"), **LAYOUT)
    draft.delete("cve", cves(spark, "").select("cve_id"))
    draft.publish()
    compacted = compact_store(store)
    assert (
        compacted.folders("cve") == []
        and compact_store(store).version == compacted.version
    )

    draft = store.draft()
    draft.append("cve", cves(spark, "again"))
    assert len(get_bucket_ids(list_data_files(draft.folders("cve")[0]))) == 6


def test_column_drop_is_metadata_only_and_name_cannot_be_reused(spark, store):
    draft = store.draft()
    draft.replace("cve", cves(spark, "old"), **LAYOUT)
    files = list_data_files(store.root)
    draft.keep_columns("cve", [])
    assert (
        draft.publish().read("cve").columns == ["cve_id", "id_year"]
        and list_data_files(store.root) == files
    )
    with pytest.raises(ValueError, match="were dropped"):
        store.draft().append(
            "cve", cves(spark, "new").withColumnRenamed("state", "STATE")
        )


def test_writes_small_buckets_in_parallel_and_splits_large_bucket(
    spark, store, monkeypatch
):
    draft = store.draft()
    draft.replace("small", cves(spark, "old"), **LAYOUT)
    files = list_data_files(draft.folders("small")[0])
    writer_task_ids = {file.name.split("-")[1] for file in files}
    assert len(files) == 6 and len(writer_task_ids) >= min(
        spark.sparkContext.defaultParallelism, 2
    )

    monkeypatch.setattr(tables, "_MAX_BYTES_PER_TASK", 1_000)
    single_bucket_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "concat('CVE-2020-', id) AS cve_id"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}):
        draft.replace("large", single_bucket_df, bucket_by="cve_id")
    files = list_data_files(draft.folders("large")[0])
    assert len(files) > 1 and get_bucket_ids(files) == {"2020000"}


def test_key_filter_matches_keys_with_sql_special_characters(spark):
    keys = [
        "CVE-2020-0001",
        "",
        "it's",
        "a\\b",
        "${env:HOME}",
        "é",
        "a\n",
        "--",
        "https://host.example/a_b",
    ]
    df = create_df(spark, "key string", zip([*keys, "other", None]))
    key_filter = KeyFilter.of_ids(
        create_df(spark, "key string", zip([*keys, *keys, None]))
    )
    assert sorted(key_filter.values) == sorted(keys) and sorted(
        key_filter.id_ranges
    ) == [0, 2020000]
    assert rows(df.filter(key_filter.condition())) == sorted(zip(keys))
    assert KeyFilter.of_ids(df.limit(0)) == KeyFilter("key", [], [])
