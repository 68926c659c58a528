"""Convert tables to and from flat stores, which represent every value as a string."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_format,
    from_json,
    isnull,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampType,
)

from patchmine.functions.text_values import (
    decimal_number,
    iso_timestamp,
    quoted_list,
    whole_number,
)
from patchmine.operators.frames import ColumnSteps, quoted, apply_column_steps

# Strings that Python produces when it writes missing values as text.
NULL_STRINGS = ("None", "nan")

FLAT_CVE_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "state": lambda text: text,
    "date_published": iso_timestamp,
    "meta_title": lambda text: text,
    "reference_urls": quoted_list,
    "problem_types": quoted_list,
    "impacts": quoted_list,
    "base_score": decimal_number,
    "serial_no": whole_number,
}

_NESTED_TYPES = (ArrayType, MapType, StructType)
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def cast_flat_cves(flat_cves: DataFrame) -> DataFrame:
    """Cast a string-only cve table to typed columns. ``bad_values`` counts each row's unparseable values."""
    return apply_column_steps(flat_cves, _cast_steps()).select(
        "cve_id", *FLAT_CVE_PARSERS, "bad_values"
    )


def to_text_table(df: DataFrame) -> DataFrame:
    """Serialize values to strings: nested types as JSON, timestamps as ISO 8601, binary as hex. Nulls are preserved."""

    def serialize(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, _NESTED_TYPES):
            return to_json(value)
        if isinstance(data_type, TimestampType):
            return date_format(value, _ISO_FORMAT)
        return (
            F.hex(value) if isinstance(data_type, BinaryType) else value.cast("string")
        )

    return df.select(
        *[
            serialize(quoted(field.name), field.dataType).alias(field.name)
            for field in df.schema
        ]
    )


def from_text_table(texts: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize string columns to the types in ``schema``. This is the inverse of ``to_text_table``."""

    def deserialize(text: Column, data_type: DataType) -> Column:
        if isinstance(data_type, _NESTED_TYPES):
            return from_json(text, data_type)
        return (
            unhex(text)
            if isinstance(data_type, BinaryType)
            else text.try_cast(data_type)
        )

    return texts.select(
        *[
            deserialize(quoted(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def table_checksum(df: DataFrame) -> Column:
    """Return an aggregate checksum of all rows that is order-independent and distinguishes null from empty."""
    # xxhash64 skips nulls, so encode them explicitly: as a flag per column, and through JSON in nested values.
    values = [
        (
            to_json(quoted(field.name))
            if isinstance(field.dataType, _NESTED_TYPES)
            else quoted(field.name)
        )
        for field in df.schema
    ]
    row_hash = xxhash64(*values, *[isnull(quoted(name)) for name in df.columns])
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(38, 0)")))


@cache
def _cast_steps() -> ColumnSteps:
    texts = {
        name: when(~col(name).isin(*NULL_STRINGS), col(name))
        for name in FLAT_CVE_PARSERS
    }
    typed_cols = {name: parse(texts[name]) for name, parse in FLAT_CVE_PARSERS.items()}
    return (
        {**typed_cols, "given": _count_non_null_values(*texts.values())},
        {"bad_values": col("given") - _count_non_null_values(*map(col, typed_cols))},
    )


def _count_non_null_values(*values: Column) -> Column:
    return sum(value.isNotNull().cast("int") for value in values)
