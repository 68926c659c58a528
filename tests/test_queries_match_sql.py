"""Compare each deterministic query, row by row, with its DuckDB reference SQL."""

import importlib
import importlib.util
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patchmine.operators.links import LINK_COLUMNS
from patchmine.queries.catalog import all_queries
from patchmine.schemas import INPUT_SCHEMAS
from tests.helpers import assert_same_rows, run_sql

JSON_COLUMNS = {
    "flatten_cve_fields": ["json_value"],
    "metric_entries": ["json_value"],
    "export_text_table": ["added_lines", "removed_lines"],
}
COMPARED_WITH_PYTHON = {"build_cve_history", "retry_rejected_commits"}
STORE_TOPICS = ("upkeep", "reports", "hunk_sizes", "fixes")
NON_NULL_COLUMNS = (
    *LINK_COLUMNS,
    "file_id",
    "file_pos",
    "hunk_pos",
    "file_path",
    "programming_language",
    "message",
)


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{query.__name__.upper()}_SQL", None
    )


QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def assert_matches_sql(spark, name, data_dir):
    actual = QUERIES[name](spark, str(data_dir)).toArrow()
    assert_same_rows(
        actual,
        run_sql(data_dir, get_reference_sql(QUERIES[name])),
        JSON_COLUMNS.get(name, ()),
    )
    return actual


@pytest.fixture(scope="module")
def empty_tables(data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def odd_tables(data_root, tmp_path_factory):
    """Copy the sample tables, injecting nulls, null array elements, duplicate rows and CVE IDs with no valid year."""
    data_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(11)

    def corrupt_value(column, value):
        if column == "cve_id":
            return value.replace("-", "-x", 1) if value.endswith("7") else value
        if column in NON_NULL_COLUMNS or rng.random() > 0.2:
            return value
        return (
            rng.choice([None, [], [None, *value]]) if isinstance(value, list) else None
        )

    for name in INPUT_SCHEMAS:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        if name.startswith(("stored_", "flat_")):
            rows = [
                {column: corrupt_value(column, value) for column, value in row.items()}
                for row in table.to_pylist()
            ]
            duplicates = rows[::3] if name in ("stored_repository", "flat_cve") else []
            table = pa.Table.from_pylist(rows + duplicates, table.schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


def test_only_approximate_and_prediction_queries_lack_a_reference():
    for name in QUERIES.keys() - QUERIES_WITH_SQL - COMPARED_WITH_PYTHON:
        assert name.startswith("approx_") or QUERIES[name].__module__.endswith(
            "predictions"
        )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    assert assert_matches_sql(spark, name, data_root / "sf0.01").num_rows > 0


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES_WITH_SQL
        if QUERIES[name].__module__.endswith(STORE_TOPICS)
    ],
)
def test_query_matches_sql_on_dirty_data(spark, odd_tables, name):
    assert_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(spark, name, empty_tables)
    else:
        expected = [("all", 0, 0, 0, 0)] if name == "approx_distinct_counts" else []
        assert [
            tuple(row) for row in QUERIES[name](spark, str(empty_tables)).collect()
        ] == expected
