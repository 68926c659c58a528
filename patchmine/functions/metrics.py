"""Column functions for severity metrics, which records store as a JSON array of objects with arbitrary keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    flatten,
    get,
    struct,
    transform,
    try_variant_get,
)

from patchmine.functions.json_values import members, parse_variant, value_type


def metric_objects(metrics: Column | str) -> Column:
    """Parse the ``metrics`` JSON string into an array of variants, or return null if it is not an array."""
    return parse_variant(metrics, "array<variant>")


def metric_values(objects: Column) -> Column:
    """Flatten the metric objects into structs of ``metric_pos``, ``name``, ``value_type`` and ``text``.

    A nested object produces one entry per field, named ``key_field``. JSON nulls are dropped.
    """

    def flatten_metric(metric: Column, metric_pos: Column) -> Column:
        def build_entry(name: Column, value: Column) -> Column:
            return struct(
                metric_pos.alias("metric_pos"),
                name.alias("name"),
                value_type(value).alias("value_type"),
                try_variant_get(value, "$", "string").alias("text"),
            )

        def flatten_member(member: Column) -> Column:
            fields = transform(
                members(member["value"]),
                lambda field: build_entry(
                    concat_ws("_", member["key"], field["key"]), field["value"]
                ),
            )
            return coalesce(fields, array(build_entry(member["key"], member["value"])))

        return flatten(transform(members(metric), flatten_member))

    entries = flatten(array_compact(transform(objects, flatten_metric)))
    return F.filter(entries, lambda entry: entry["value_type"] != "null")


def first_number(objects: Column, path: str) -> Column:
    """Return the first JSON number at ``path`` in array order, or null if there is none."""
    values = transform(
        objects, lambda metric: try_variant_get(metric, f"$.{path}", "variant")
    )
    numbers = F.filter(values, lambda value: value_type(value) == "number")
    return try_variant_get(get(numbers, 0), "$", "double")


def first_text(objects: Column, path: str) -> Column:
    """Return the first non-null value at ``path`` in array order, as a string."""
    values = transform(
        objects, lambda metric: try_variant_get(metric, f"$.{path}", "string")
    )
    return get(array_compact(values), 0)
