"""Generic, schema-independent DataFrame operations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
)

# Ordered groups of named columns. Each group may reference columns added by earlier groups.
ColumnSteps = Sequence[dict[str, Column]]


def quoted(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return col(_quote_identifier(name))


def to_single_column_df(
    spark: SparkSession, name: str, values: DataFrame | Sequence[str]
) -> DataFrame:
    """Return a DataFrame with the single string column ``name``, selected from a DataFrame or built from a list."""
    if isinstance(values, DataFrame):
        return values.select(name)
    value_list = [values] if isinstance(values, str) else list(values)
    return spark.createDataFrame(pa.table({name: pa.array(value_list, pa.string())}))


def apply_column_steps(df: DataFrame, steps: ColumnSteps) -> DataFrame:
    """Add each group of columns in order."""
    return reduce(lambda acc, columns: acc.withColumns(columns), steps, df)


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a barrier that blocks predicate pushdown.

    Catalyst pushes a filter through a projection by inlining the projected expression at every use. It
    cannot push one through a generator, so a single-row generator ensures each value is evaluated only once.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(values)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_by_name`` and add a leading ``batch`` column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias("batch"), "*") for name, df in batches.items()
    )


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``, along with any extra per-key aggregates.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    first_rows = df.groupBy(*key_cols).agg(
        F.min(struct(*order_cols, *other_cols)).alias("_first"), *extra_aggs
    )
    return first_rows.select("*", "_first.*").select(
        *df.columns, *first_rows.columns[len(key_cols) + 1 :]
    )


def count_by_source(key: str, **sources: DataFrame) -> DataFrame:
    """Count rows per value of ``key`` across all sources, with one count column per source.

    A single partial aggregation over the union replaces an outer join and is not affected by key skew.
    """
    tagged = union_batches(
        {name: source.select(key) for name, source in sources.items()}
    )
    return tagged.groupBy(key).agg(
        *[count_if(col("batch") == name).alias(name) for name in sources]
    )


def count_non_nulls(
    df: DataFrame, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Count each column's non-null values in a single pass, returning ``column_name`` and ``filled``.

    ``labels`` selects the columns and maps each to the name it is reported under.
    """
    if labels is None:
        labels = {name: name for name in df.columns}
    counts = array(*[count(_quote_identifier(name)) for name in labels]).cast(
        "array<bigint>"
    )
    counts_by_label = map_from_arrays(
        lit(list(labels.values())).cast("array<string>"), counts
    )
    return df.agg(counts_by_label.alias("counts")).select(
        explode("counts").alias("column_name", "filled")
    )


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``column_count`` for each table."""
    return union_by_name(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
        )
        for name, table in tables.items()
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
