"""Parse typed values from strings. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    substring,
    transform,
    when,
)

_ISO_TIMESTAMP = (
    r"^(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
    r"(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
_DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_WHOLE_NUMBER = r"^([+-]?\d+)(?:\.0)?\z"
_LIST_ITEM = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST = rf"(?s)^\[(?:{_LIST_ITEM}(?:, {_LIST_ITEM})*+)?\]\z"


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match, or return null if there is no match or the group is empty."""
    return nullif(regexp_extract(text, pattern, group), lit(""))


def iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date or timestamp. The offset defaults to UTC, regardless of the session time zone."""
    date = regexp_extract_or_null(text, _ISO_TIMESTAMP, 1)
    time = coalesce(regexp_extract_or_null(text, _ISO_TIMESTAMP, 2), lit("00:00"))
    time_with_seconds = regexp_replace(time, r"^\d\d:\d\d\z", "$0:00")
    zone = coalesce(regexp_extract_or_null(text, _ISO_TIMESTAMP, 3), lit("Z"))
    return concat(date, lit("T"), time_with_seconds, zone).try_cast("timestamp_ltz")


def decimal_number(text: Column | str) -> Column:
    """Parse a decimal number as a double. Unlike a cast, this rejects ``NaN``, ``Infinity`` and ``7.5d``."""
    return regexp_extract(text, _DECIMAL, 0).try_cast("double")


def whole_number(text: Column | str) -> Column:
    """Parse an integer with an optional ``.0`` suffix."""
    return regexp_extract(text, _WHOLE_NUMBER, 1).try_cast("int")


def quoted_list(text: Column | str) -> Column:
    """Parse a list literal such as ``['a', "it's"]`` into an array. The text is regex-matched, never evaluated."""

    def unquote(item: Column) -> Column:
        return regexp_replace(substring(item, 2, length(item) - 2), r"(?s)\\(.)", "$1")

    items = regexp_extract_all(text, lit(f"(?s){_LIST_ITEM}"), 0)
    return when(rlike(text, lit(_LIST)), transform(items, unquote))
