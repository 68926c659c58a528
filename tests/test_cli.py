import json

import pytest

from patchmine.cli import ANALYSES, main
from patchmine.schemas import RECORDED_RESPONSE_SCHEMA
from patchmine.sources.store import Store
from tests import samples
from tests.helpers import assert_same_rows, create_df, rows
from tests.samples import change, commit_url, make_single_file_diff, path, record

A, B = commit_url("a"), commit_url("b")


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Create a directory with a checkout, commit texts, a change feed, and a store built and refreshed from them."""
    root = tmp_path_factory.mktemp("site")
    (root / "tree" / path(1)).parent.mkdir(parents=True)
    (root / "tree" / path(1)).write_text(record(1, A))
    (root / "tree" / path(2)).write_text(record(2))
    diffs = {A: make_single_file_diff("a.cs"), B: make_single_file_diff("b.cpp")}
    samples.create_commit_text_df(spark, diffs).write.parquet(f"{root}/texts")
    samples.feed(spark, change(1, path(2), record(2, B))).write.parquet(f"{root}/feed")
    run(root, "collect --tree {}/tree --commit-text {}/texts --store {}/store")
    run(
        root,
        "stream-refresh --feed {}/feed --commit-text {}/texts --store {}/store --checkpoint {}/progress",
    )
    return root


def run(root, command: str) -> None:
    main([arg.format(root) for arg in command.split()])


def test_collect_and_stream_refresh_populate_store(spark, site):
    assert rows(Store(spark, f"{site}/store").read("hunk_collection"), "file_path") == [
        ("a.cs",),
        ("b.cpp",),
    ]


def test_report_runs_on_collected_store(spark, site):
    run(site, "report --store {}/store --tree {}/tree --output {}/report")
    report = Store(spark, f"{site}/report").snapshot()
    assert len(report.tables) == 12
    assert dict(rows(report.read("headline_figures")))["included_percent"] == 100
    assert rows(report.read("top_hunk_languages")) == [
        (1, "C#", 1, 50.0),
        (2, "C++", 1, 50.0),
    ]


def test_export_pairs_overwrites_previous_export_and_partitions_by_language(
    spark, site, capsys
):
    for _ in range(2):
        capsys.readouterr()
        run(site, "export-pairs --store {}/store --output {}/pairs")
    assert json.loads(capsys.readouterr().out) == {"version": 2, "rows": 2}
    (export_dir,) = Store(spark, f"{site}/pairs").snapshot().folders("cve_fix_pairs")
    partition_df = spark.read.parquet(f"{export_dir}/language=C++")
    assert rows(partition_df, "programming_language", "code_after") == [
        ("C++", "new b.cpp\n")
    ]


def test_all_analyses_resolve_against_collected_store_schema(spark, site):
    tables = Store(spark, f"{site}/store").snapshot(1).collection()
    assert all(analysis(tables).columns for analysis in ANALYSES.values())


def test_query_saves_named_query_result(spark, data_root, tmp_path):
    main(
        [
            "query",
            "top_cwes",
            "--data",
            str(data_root / "sf0.001"),
            "--save-to",
            str(tmp_path),
        ]
    )
    assert Store(spark, str(tmp_path)).read("top_cwes").columns == [
        "rank",
        "cwe_id",
        "cves",
    ]


def test_collect_requires_commit_text_source_and_separate_cache_directory(site):
    with pytest.raises(SystemExit, match="--commit-text"):
        run(site, "collect --tree {}/tree --store {}/other")
    with pytest.raises(SystemExit, match="another folder"):
        run(site, "collect --tree {}/tree --store {}/other --fetch-into {}/other/")


def test_import_text_loads_cves_and_commit_links(spark, data_root, tmp_path):
    main(
        [
            "import-text",
            "--flat-cve",
            str(data_root / "sf0.001" / "flat_cve.parquet"),
            "--store",
            str(tmp_path),
        ]
    )
    imported = Store(spark, str(tmp_path)).snapshot()
    assert dict(imported.read("cve").dtypes)["reference_urls"] == "array<string>"
    assert (
        imported.report["repository"]["rows"] == imported.read("repository").count() > 0
    )


def test_refresh_retries_failed_commit_fetch(spark, site):
    for name, status in (("down", 503), ("up", 200)):
        responses = [
            (
                0,
                f"{A}.diff",
                status,
                None,
                make_single_file_diff("late.c").encode(),
                samples.START_TIME,
            )
        ]
        create_df(spark, RECORDED_RESPONSE_SCHEMA, responses).write.parquet(
            f"{site}/{name}"
        )
    fetch_args = "--store {}/retried --fetch-into {}/cache --waves 1 --responses {}/"
    run(site, f"collect --wide --tree {{}}/tree {fetch_args}down")
    store = Store(spark, f"{site}/retried")
    assert (
        rows(store.read("rejects")) == [("diff", A, "missing")]
        and store.read("cve_wide").count() == 1
    )
    run(site, f"refresh --retry-failed --changes {{}}/feed {fetch_args}up")
    assert rows(store.read("hunk_collection"), "file_path") == [("late.c",)]
    assert rows(store.read("rejects")) == [("diff", B, "missing")]


def test_compacted_store_supports_refresh_but_not_upsert(spark, site):
    samples.feed(spark, change(2, path(1), None)).write.parquet(f"{site}/deletion")
    run(site, "compact --store {}/store --output {}/compacted")
    run(
        site,
        "refresh --changes {}/deletion --commit-text {}/texts --store {}/compacted",
    )
    assert rows(
        Store(spark, f"{site}/compacted").read("hunk_collection"), "file_path"
    ) == [("b.cpp",)]
    with pytest.raises(ValueError, match="refresh it"):
        run(site, "upsert --changes {}/feed --store {}/compacted")


@pytest.mark.parametrize("command", ["fix-pairs", "extract"])
def test_fix_pairs_are_filtered_by_language(spark, site, command):
    run(
        site, f"{command} --store {{}}/store --languages C++ Go --output {{}}/{command}"
    )
    assert rows(Store(spark, f"{site}/{command}").read("fix_pairs"), "code_before") == [
        ("old b.cpp\n",)
    ]


@pytest.mark.parametrize("name", ["cve_weakness", "cve_severity", "fix_suggestions"])
def test_reloaded_model_reproduces_predictions(spark, data_root, tmp_path, name):
    for option in ("--save-model", "--model"):
        run(
            tmp_path,
            f"learn {name} --store {data_root}/sf0.001 --output {{}}/out {option} {{}}/model",
        )
    original, reloaded = (
        Store(spark, f"{tmp_path}/out").snapshot(version).read(name).toArrow()
        for version in (1, 2)
    )
    assert_same_rows(original, reloaded)


def test_collect_ingests_changed_paths_and_withdraw_deletes_ids(spark, site, tmp_path):
    collect_command = (
        "collect --tree {}/tree --changed-paths {}/pulled --store {}/store --wide"
    )
    (tmp_path / "tree" / path(1)).parent.mkdir(parents=True)
    for number, url in enumerate((A, B), start=1):
        (tmp_path / "tree" / path(number)).write_text(record(number, url))
        (tmp_path / "pulled").write_text(f"README.md\n{path(number)}\n")
        run(tmp_path, f"{collect_command} --commit-text {site}/texts")
    assert rows(Store(spark, f"{tmp_path}/store").read("cve_wide"), "path") == [
        (path(1),),
        (path(2),),
    ]

    (tmp_path / "ids").write_text(samples.cve_id(1))
    run(tmp_path, "withdraw --ids {}/ids --store {}/store")
    run(tmp_path, "settle --store {}/store")
    run(tmp_path, f"reconcile --store {{}}/store --commit-text {site}/texts")
    run(tmp_path, "export-diffs --store {}/store --output {}/diffs")
    exported_df = Store(spark, f"{tmp_path}/diffs").read("commit_diffs")
    assert rows(exported_df, "url", "cve_ids", "diff") == [
        (B, [samples.cve_id(2)], make_single_file_diff("b.cpp"))
    ]


def test_product_fixes_prints_fixes_for_indexed_product(spark, tmp_path, capsys):
    files = {
        path(number): record(number, A, affected=[{"product": f"tool{number}"}])
        for number in (1, 2)
    }
    samples.tree(spark, files).write.parquet(f"{tmp_path}/tree.parquet")
    run(tmp_path, "index-products --tree {}/tree.parquet --store {}/index")
    run(tmp_path, "product-fixes --store {}/index --product tool2")
    stdout = capsys.readouterr().out
    assert (
        samples.cve_id(2) in stdout and A in stdout and samples.cve_id(1) not in stdout
    )
