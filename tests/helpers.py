"""Test helpers for comparing tables and running reference SQL over the same files in DuckDB."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchmine.schemas import INPUT_SCHEMAS


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate(
    spark: SparkSession, expression, values, value_type: str = "string"
) -> list:
    """Evaluate ``expression("value")`` for each value and return the results in input order."""
    df = create_df(spark, f"value {value_type}", [(value,) for value in values])
    return df.select(expression("value")).toArrow().column(0).to_pylist()


def rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted deterministically."""
    return _to_sorted_rows((table.select(*columns) if columns else table).toArrow())


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir / name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table, json_columns=()) -> None:
    """Assert that two tables are equal, ignoring row order, float rounding and JSON formatting in ``json_columns``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _to_sorted_rows(actual, json_columns), _to_sorted_rows(expected, json_columns)
    ):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def get_plan_metrics(executed_df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Return ``metric`` for each plan node named ``node_name``. The query must already have run with AQE disabled."""
    nodes = [executed_df._jdf.queryExecution().executedPlan()]
    values = []
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName().strip() == node_name:
            values.append(node.metrics().apply(metric).value())
    return values


def list_data_files(directory: Path | str) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


@contextmanager
def unreadable(files):
    """Temporarily corrupt the given Parquet files so that any job that reads them fails."""
    contents = {file: file.read_bytes() for file in files}
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _to_sorted_rows(table: pa.Table, json_columns=()) -> list[tuple]:
    def parse_value(name, value):
        return (
            json.loads(value) if name in json_columns and value is not None else value
        )

    def sort_key(value):
        if isinstance(value, datetime):
            return 1, value.timestamp()
        if isinstance(value, list | dict):
            return 1, json.dumps(value, sort_keys=True, default=str)
        return (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )

    tuples = [
        tuple(parse_value(name, value) for name, value in row.items())
        for row in table.to_pylist()
    ]
    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])
