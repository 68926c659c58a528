"""Tests for text table parsing and export. The malformed values are synthetic."""

import itertools
from datetime import UTC, datetime

import pytest

from patchmine.functions import text_values
from patchmine.operators.text_tables import from_text_table, cast_flat_cves
from patchmine.plans import exports
from patchmine.schemas import INPUT_SCHEMAS
from tests.helpers import evaluate, create_df, rows, settings


def test_list_literals_are_parsed_without_eval(spark):
    cases = {
        "[]": [],
        "['a', \"it's, ok\", 'a', '']": ["a", "it's, ok", "a", ""],
        r"['a\'b', 'c\\', '\n']": ["a'b", "c\\", "n"],
        "['two\nlines']": ["two\nlines"],
        str(["x" * 50] * 5000): ["x" * 50] * 5000,
        "['" + "\\'" * 20000 + "']": ["'" * 20000],
        "['a','b']": None,
        "['a', 'b": None,
        "['a']\n": None,
        "[None]": None,
        "list(['a'] * 3)": None,
        "": None,
    }
    assert evaluate(spark, text_values.quoted_list, cases) == list(cases.values())


def test_timestamps_without_offset_default_to_utc(spark):
    noon = datetime(2021, 3, 4, 12, tzinfo=UTC)
    cases = {
        "2021-03-04T12:00:00": noon,
        "2021-03-04 12:00": noon,
        "2021-03-04T14:00+02:00": noon,
        "2021-03-04T06:30:00-0530": noon,
        "2021-03-04T12:00:00.1234567Z": noon.replace(microsecond=123456),
        "2021-03-04": noon.replace(hour=0),
        **dict.fromkeys(["2021-02-30T00:00:00", "2021", "12:00:00", "now", "", None]),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        assert evaluate(spark, text_values.iso_timestamp, cases) == list(cases.values())


def test_malformed_values_become_null_and_are_counted(spark):
    raw_rows = [
        ("None", "None", "nan", "none", "nan", None, "[]", "7.5", "2.0"),
        ("bad", "", "", "nan", "['a'", "x", "None", "NaN", "2.5"),
        ("large", None, None, None, None, None, None, "7.5d", "99999999999"),
    ]
    assert rows(
        cast_flat_cves(create_df(spark, INPUT_SCHEMAS["flat_cve"], raw_rows))
    ) == [
        ("None", None, None, "none", None, None, [], 7.5, 2, 0),
        ("bad", "", *[None] * 7, 5),
        ("large", *[None] * 8, 2),
    ]


def test_export_round_trips_arbitrary_strings(spark, tmp_path):
    tokens = [
        "",
        "a",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        " ",
        "#",
        "\0",
        "﻿",
        " ",
        "🙂",
        "\\N",
        "null",
    ]
    texts = [
        None,
        *sorted(
            {
                "".join(combination)
                for combination in itertools.product(tokens, repeat=3)
            }
        ),
    ]
    source_df = create_df(
        spark,
        "first string, list array<string>, last string",
        [(text, [text], text) for text in texts],
    )
    exported_df = exports.export_as_text(source_df, str(tmp_path / "out"))
    assert rows(exported_df, "first", "last") == rows(source_df, "first", "last")
    assert rows(from_text_table(exported_df, source_df.schema)) == rows(source_df)


def test_export_round_trips_all_stored_data_types(spark, tmp_path):
    schema = (
        "n int, x double, flag boolean, at timestamp, digest binary, list array<string>"
    )
    values = [
        (-1, 0.1, True, datetime(2021, 3, 4, 5, 6, 7, 8, tzinfo=UTC), b"\xff\0", []),
        (None,) * 6,
    ]
    source_df = create_df(spark, schema, values)
    assert rows(
        from_text_table(
            exports.export_as_text(source_df, str(tmp_path / "out")), source_df.schema
        )
    ) == rows(source_df)


def test_lossy_export_raises_error(spark, tmp_path, monkeypatch):
    original_read = exports.read_delimited
    monkeypatch.setattr(
        exports, "read_delimited", lambda *args: original_read(*args).fillna("")
    )
    with pytest.raises(ValueError, match="does not restore"):
        exports.export_as_text(
            create_df(spark, "a string, b string", [("x", None)]), str(tmp_path / "out")
        )
