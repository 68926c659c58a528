import json
import random
from datetime import UTC, datetime

from patchmine.functions.identifiers import id_year
from patchmine.operators import records
from tests import samples
from tests.helpers import evaluate, rows
from tests.samples import commit_url, record

URL = commit_url("a")

FULL_RECORD = record(
    1,
    "https://tracker.example/1",
    URL,
    metadata={
        "state": "PUBLISHED",
        "datePublished": "2021-03-04T05:06:07.000Z",
        "dateUpdated": "soon",
    },
    title="Overflow in “copy”",
    descriptions=[
        {"lang": "en", "value": "Overflow"},
        {"lang": "es", "value": "Desborde"},
    ],
    problemTypes=[
        {"descriptions": [{"cweId": "CWE-120"}, {"description": "other"}]},
        {},
    ],
    impacts={"capecId": "CAPEC-100"},
    metrics=[{"cvssV3_1": {"baseScore": 7.5}}],
)


def parsed(spark, contents, column):
    files_df = samples.tree(
        spark, {f"{index:06d}.json": content for index, content in enumerate(contents)}
    )
    return [value for _, value in rows(records.parse_records(files_df), "path", column)]


def reference_status(content: str) -> str:
    def get_field(parent, key):
        return parent.get(key) if isinstance(parent, dict) else None

    try:
        document = json.loads(content)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    if get_field(get_field(document, "cveMetadata"), "cveId") is None:
        return "no_id"
    return (
        "ok"
        if isinstance(get_field(get_field(document, "containers"), "cna"), dict)
        else "no_cna"
    )


def test_parses_record_into_single_typed_row(spark):
    (row,) = (
        records.parse_cve_table(samples.tree(spark, {"a.json": FULL_RECORD}))
        .toArrow()
        .to_pylist()
    )
    assert json.loads(row.pop("metrics")) == [{"cvssV3_1": {"baseScore": 7.5}}]
    assert row == {
        "path": "a.json",
        "cve_id": "CVE-2020-0000001",
        "id_year": 2020,
        "state": "PUBLISHED",
        "assigner_short_name": None,
        "date_published": datetime(2021, 3, 4, 5, 6, 7, tzinfo=UTC),
        "date_updated": None,
        "meta_title": "Overflow in “copy”",
        "descriptions": ["Overflow", "Desborde"],
        "reference_urls": ["https://tracker.example/1", URL],
        "problem_types": ["CWE-120"],
        "impacts": ["CAPEC-100"],
        "content": FULL_RECORD,
    }


def test_parses_problem_types_into_cwe_lists(spark):
    duplicate_cwes = [
        {"descriptions": [{"cweId": "CWE-1"}]},
        None,
        {"descriptions": [None, {"cweId": "CWE-1"}]},
    ]
    inputs = [None, [], {}, [{}], [{"descriptions": [{"lang": "en"}]}], duplicate_cwes]
    contents = [record(1, problemTypes=value) for value in inputs]
    assert parsed(spark, contents, "problem_types") == [None] * 3 + [
        ["unknown"]
    ] * 2 + [["CWE-1", "CWE-1"]]


def test_parses_impacts_from_list_or_single_object(spark):
    inputs = [
        None,
        [],
        {},
        [{}],
        {"descriptions": []},
        {"capecId": "A"},
        [{"capecId": "A"}, {}, {"capecId": "A"}],
    ]
    contents = [record(1, impacts=value) for value in inputs]
    assert parsed(spark, contents, "impacts") == [
        None,
        None,
        None,
        [],
        [],
        ["A"],
        ["A", "A"],
    ]


def test_reference_without_url_is_kept_as_null(spark):
    contents = [
        record(1, references=value) for value in ([{"name": "x"}, {"url": "u"}], [], {})
    ]
    assert parsed(spark, contents, "reference_urls") == [[None, "u"], None, None]


def test_status_matches_strict_parser_on_malformed_json(spark):
    # The corruption is synthetic: every truncation, random mutations, and hand-picked edge cases.
    rng = random.Random(7)
    mistyped_record = record(
        2,
        descriptions={"value": [1]},
        problemTypes=[{"descriptions": "none"}, 3],
        title=[{}],
    )
    contents = [
        *[
            FULL_RECORD + suffix
            for suffix in (" \n", "x", "}", "]", "{}", ",{}", ",null", ",")
        ],
        *[
            FULL_RECORD + suffix
            for suffix in (
                '],"x":[1',
                '],"closed":true} junk',
                ',{}],"x":[{}',
                "]}",
                ',"seal"]',
            )
        ],
        *[
            "[]",
            "null",
            "5",
            '"text"',
            " ",
            f"[{FULL_RECORD}]",
            FULL_RECORD.replace('"', "'"),
        ],
        *[
            json.dumps({"containers": {"cna": cna}, "cveMetadata": {"cveId": "x"}})
            for cna in ("", [], [{}], 1, {})
        ],
        *[
            json.dumps({"cveMetadata": metadata})
            for metadata in ([{"cveId": "x"}], {"CVEID": "x"}, "x", None)
        ],
    ]
    for original in (FULL_RECORD, mistyped_record):
        contents += [original[:length] for length in range(len(original) + 1)]
        for _ in range(1500):
            pos = rng.randrange(len(original))
            contents.append(
                original[:pos]
                + rng.choice(['"', "{", "}", "[", "]", ",", ":", ""])
                + original[pos + 1 :]
            )
    for content, status in zip(
        contents, parsed(spark, contents, "status"), strict=True
    ):
        assert status == reference_status(content), content


def test_find_commit_mentions_matches_on_raw_text(spark):
    files = {
        "compact.json": '{"url":"a/commit/1","url" :\n "b","url":"a/commit/1"',
        "committee.json": '{"adp": {"url": "https://example.org/committee"}}',
        "upper.json": '{"url": "COMMIT"}',
        "other_key.json": '{"URL": "commit", "url": "a", "note": "commit"}',
        "two_lines.json": '{"url": "commit\n"}',
        "copy.json.orig": '{"url": "commit"}',
    }
    assert rows(records.find_commit_mentions(samples.tree(spark, files))) == [
        ("committee.json", 1, ["https://example.org/committee"]),
        ("compact.json", 3, ["a/commit/1", "a/commit/1"]),
    ]


def test_catalog_uses_only_file_names(spark):
    paths = [
        "cves/delta.json",
        "a/cve-1999-1.json",
        "x/Cve_record.json",
        "CVE-2020-1.JSON",
        "CVE-2020-2.json.json",
    ]
    assert rows(
        records.catalog(samples.tree(spark, dict.fromkeys(paths, ""))),
        "cve_id",
        "id_year",
    ) == [
        ("CVE-2020-2.json", 2020),
        ("Cve_record", None),
        ("cve-1999-1", 1999),
    ]


def test_id_year_is_null_unless_an_integer(spark):
    ids = [
        "CVE-2020-1",
        "CVE-2020",
        "CVE--1",
        "CVE-20.5-1",
        "CVE-99999999999-1",
        "CVE",
        None,
    ]
    assert evaluate(spark, id_year, ids) == [2020, 2020, None, None, None, None, None]
