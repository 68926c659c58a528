from patchmine.operators import diffs
from patchmine.plans.exports import COMMIT_DIFFS, export_commit_diffs
from patchmine.plans.products import build_product_index, find_product_fixes
from patchmine.schemas import PRODUCT_INDEX, Collection
from tests import samples
from tests.helpers import rows
from tests.samples import commit_url, cve_id, make_single_file_diff, path, record

MODE_CHANGE_DIFF = "diff --git a/run.sh b/run.sh\nold mode 100644\nnew mode 100755\n"


def test_export_reassembles_diffs_and_flags_missing_files_and_hunks(spark, store):
    full_diff = (
        make_single_file_diff("a.c", hunks=12)
        + MODE_CHANGE_DIFF
        + make_single_file_diff("b.c")
        + "\\ No newline at end of file\n"
    )
    urls = ("whole", "lost hunk", "lost file")
    files_df = diffs.changed_files(
        diffs.validate_commits(
            samples.create_commit_text_df(spark, dict.fromkeys(urls, full_diff))
        )
    )
    tables = Collection(
        cve=None,
        repository=samples.stored(
            spark,
            "repository",
            [{"cve_id": name, "url": "whole"} for name in ("b", "B", "b")],
        ),
        patches=diffs.patch_rows(files_df).filter(
            "NOT (url = 'lost file' AND file_pos = 1)"
        ),
        hunks=diffs.hunk_rows(files_df).filter(
            "NOT (url = 'lost hunk' AND hunk_pos = 3)"
        ),
    )
    exported = export_commit_diffs(tables, store)
    assert exported.report == {"commits": 3, "damaged": 2}
    assert rows(exported.read(COMMIT_DIFFS).filter("url != 'lost hunk'")) == [
        (
            "lost file",
            [],
            "[PATCH] Fix",
            full_diff.replace(MODE_CHANGE_DIFF, ""),
            "ok",
            True,
        ),
        ("whole", ["B", "b"], "[PATCH] Fix", full_diff, "ok", False),
    ]


def test_product_index_maps_versions_to_cves_and_commits(spark, store):
    fix_urls = [commit_url("a"), commit_url("b")]
    version_range = {"version": "1", "status": "affected", "lessThan": "2"}
    parser_product = {
        "vendor": "Acmé",
        "product": "parser",
        "versions": [version_range, version_range, {"lessThanOrEqual": "3"}],
    }
    files = {
        path(1): record(1, *reversed(fix_urls), affected=[parser_product]),
        "copy.json": record(1, fix_urls[0], affected=[parser_product]),
        path(2): record(2, affected=[{"product": "Parser", "versions": []}, {}]),
        path(3): record(3, fix_urls[0]),
        "notes.txt": record(4, affected=[parser_product]),
    }
    index_df = build_product_index(store, samples.tree(spark, files)).read(
        PRODUCT_INDEX
    )
    parser_rows = [
        ("Acmé", "parser", None, None, None, "3", cve_id(1), fix_urls),
        ("Acmé", "parser", "1", "affected", "2", None, cve_id(1), fix_urls),
    ]
    assert (
        rows(index_df)
        == [
            (None, name, None, None, None, None, cve_id(2), [])
            for name in (None, "Parser")
        ]
        + parser_rows
    )
    assert rows(find_product_fixes(index_df, "parser")) == parser_rows
    assert (
        rows(find_product_fixes(index_df, "parser", "Acmé", version="1"))
        == parser_rows[1:]
    )
