"""Flatten a record's arbitrarily nested JSON objects into leaf values.

This is the only record parsing step that uses a Python UDF. Spark expressions need the nesting depth to be
known in advance; looping over variants avoids that limit, but is interpreted and several times slower.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

LEGACY_KEY_MARKER = "x_legacy"

_LEAVES_SCHEMA = "array<struct<origin: string, name: string, value_type: string, text: string, items: int>>"
_LEAVES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            **dict.fromkeys(("origin", "name", "value_type", "text"), pa.string()),
            "items": pa.int32(),
        }
    )
)
_ENCODER = json.JSONEncoder(separators=(",", ":"), ensure_ascii=False)


@dataclass(frozen=True)
class _RawDecimal:
    """A number with a decimal point or exponent, kept verbatim. A float would overflow 1e999 to ``Infinity``."""

    text: str


_VALUE_TYPES = {
    str: "string",
    int: "number",
    _RawDecimal: "number",
    bool: "boolean",
    list: "array",
}


def flatten_record(content: Column | str) -> Column:
    """Flatten the metadata and CNA container of a valid record into an array of structs, one per leaf value.

    ``name`` is the key path joined with ``_``. ``text`` holds strings unchanged and other values as JSON. Arrays
    are not flattened, and ``items`` holds their length. Nulls and legacy fields are skipped.
    """
    return arrow_udf(_flatten_batch, _LEAVES_SCHEMA)(content)


def _flatten_batch(contents: pa.Array) -> pa.Array:
    decode_first_value = json.JSONDecoder(parse_float=_RawDecimal).raw_decode
    records = (decode_first_value(content.as_py().lstrip())[0] for content in contents)
    return pa.array(
        (list(_iter_leaves(record)) for record in records), _LEAVES_ARROW_TYPE
    )


def _iter_leaves(record: dict) -> Iterator[tuple]:
    stack = [
        ("metadata", "", record["cveMetadata"]),
        ("cna", "", record["containers"]["cna"]),
    ]
    while stack:
        origin, prefix, members = stack.pop()
        for key, value in members.items():
            name = prefix + key.replace(".", "_")
            if value is None or LEGACY_KEY_MARKER in name:
                continue
            if isinstance(value, dict):
                stack.append((origin, name + "_", value))
                continue
            text = value if isinstance(value, str) else _to_json(value)
            items = len(value) if isinstance(value, list) else None
            # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
            yield origin, name.encode(errors="replace"), _VALUE_TYPES[
                type(value)
            ], text.encode(errors="replace"), items


def _to_json(value: object) -> str:
    if isinstance(value, _RawDecimal):
        return value.text
    try:
        return _ENCODER.encode(value)
    except TypeError:
        if isinstance(value, list):
            return f"[{','.join(map(_to_json, value))}]"
        return (
            "{"
            + ",".join(
                f"{_ENCODER.encode(key)}:{_to_json(item)}"
                for key, item in value.items()
            )
            + "}"
        )
