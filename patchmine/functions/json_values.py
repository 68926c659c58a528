"""Strict JSON parsing and inspection of values with an unknown schema.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the input is wrapped in an
array and followed by a random sentinel, which parses as the second element only if the input is exactly one
complete value.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    schema_of_variant,
    str_to_map,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from patchmine.functions.binding import let

_SENTINEL_KEY = f"seal{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}


def parse_object(text: Column | str, schema: str) -> Column:
    """Parse JSON into a struct with the given schema, or return null unless it is exactly one complete object.

    ``from_json`` is faster but cannot distinguish a type mismatch from a syntax error. The few records
    that it fails to parse cleanly fall back to ``parse_variant``, which can.
    """

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["trouble"].isNull() & get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY]
        )
        return when(is_valid, get(parsed[_SENTINEL_KEY], 0).dropFields(_SENTINEL_KEY))

    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    wrapper_schema = StructType().add(
        _SENTINEL_KEY,
        ArrayType(StructType.fromDDL(schema).add(_SENTINEL_KEY, "boolean")),
    )
    fast_path = let(
        from_json(
            wrapped_json, wrapper_schema.add("trouble", "string"), _STRICT_JSON_OPTIONS
        ),
        unwrap,
    )
    return coalesce(fast_path, parse_variant(text, schema))


def parse_variant(text: Column | str, as_type: str = "variant") -> Column:
    """Parse JSON and cast it to ``as_type``, or return null if it is malformed or cannot be cast."""

    def unwrap(parsed: Column) -> Column:
        return when(
            try_variant_get(parsed, "$[1]", "string") == _SENTINEL_KEY,
            try_variant_get(parsed, "$[0]", as_type),
        )

    return let(
        try_parse_json(concat(lit("["), text, lit(f',"{_SENTINEL_KEY}"]'))), unwrap
    )


def members(value: Column) -> Column:
    """Return the ``key``/``value`` entries of a variant object, or null for any other variant."""
    return map_entries(try_variant_get(value, "$", "map<string,variant>"))


def items(value: Column) -> Column:
    """Return the elements of a variant array, or null for any other variant."""
    return try_variant_get(value, "$", "array<variant>")


def value_type(value: Column) -> Column:
    """Return a variant's JSON type: ``object``, ``array``, ``string``, ``boolean``, ``number`` or ``null``."""
    # Check for objects and arrays first, because schema_of_variant would traverse all of their nested values.
    scalar_types = str_to_map(lit("STRING:string,BOOLEAN:boolean,VOID:null"))
    return (
        when(value.isNull(), "null")
        .when(members(value).isNotNull(), "object")
        .when(items(value).isNotNull(), "array")
        .otherwise(
            coalesce(
                try_element_at(scalar_types, schema_of_variant(value)), lit("number")
            )
        )
    )
