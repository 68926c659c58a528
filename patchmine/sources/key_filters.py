"""Data-skipping filters built from a batch's keys, used to prune the parts of a table that cannot match."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from patchmine.functions.identifiers import id_range

# Above this many keys, nearly every row group in the matching buckets would contain one, so pruning stops helping.
MAX_IN_LIST_KEYS = 1_000

_SAFE_LITERAL_PATTERN = re.compile(r"[\w./:-]*", re.ASCII)


@dataclass(frozen=True)
class KeyFilter:
    """A filter on a string ``column`` by key ``values`` and their ``id_ranges``. None means no restriction.

    The filter has no false negatives but may have false positives, so it must be followed by a join on the keys.
    """

    column: str
    values: Sequence[str] | None = None
    id_ranges: Sequence[int] | None = None

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeyFilter":
        """Build a filter from a single-column DataFrame, listing its keys if there are at most ``MAX_IN_LIST_KEYS``."""
        (column,) = keys_df.columns
        limited_keys = (
            keys_df.dropna().distinct().limit(MAX_IN_LIST_KEYS + 1).toArrow()[column]
        )
        return cls(
            column,
            limited_keys.to_pylist() if len(limited_keys) <= MAX_IN_LIST_KEYS else None,
        )

    @classmethod
    def of_ids(cls, keys_df: DataFrame) -> "KeyFilter":
        """Like ``of``, for CVE IDs or record paths. ID ranges are always collected, since there are few per year."""
        (column,) = keys_df.columns
        limited_keys = keys_df.dropna().distinct().limit(MAX_IN_LIST_KEYS + 1)
        ranges_df = (
            keys_df.dropna().select(id_range(column).alias("id_range")).distinct()
        )
        arrow_table = limited_keys.unionByName(
            ranges_df, allowMissingColumns=True
        ).toArrow()
        values, id_ranges = (
            array.drop_null().to_pylist() for array in arrow_table.columns
        )
        return cls(
            column, values if len(values) <= MAX_IN_LIST_KEYS else None, id_ranges
        )

    def condition(self) -> Column:
        """Return a pushdown predicate that lets Parquet skip row groups using statistics and Bloom filters."""
        return (
            lit(True)
            if self.values is None
            else build_in_filter(f"`{self.column}`", self.values)
        )


def build_in_filter(expression: str, values: Iterable[str | int]) -> Column:
    """Build the equivalent of ``isin`` for long lists as one SQL expression, avoiding a slow JVM call per value."""
    literals = ", ".join(map(_to_sql_literal, values))
    return expr(f"{expression} IN ({literals})") if literals else lit(False)


def _to_sql_literal(value: str | int) -> str:
    """Format a SQL literal. Strings that parser settings could affect are hex-encoded, which slows query planning."""
    if not isinstance(value, str):
        return f"{value:d}"
    return (
        f"'{value}'"
        if _SAFE_LITERAL_PATTERN.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )
