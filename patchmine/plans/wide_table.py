"""Build and maintain the dynamic-schema CVE table, with one column for every key found in any record.

``cve_wide`` is published together with ``cve_fields`` (each record's flattened fields), ``cve_wide_columns`` (record
counts per field name and value type) and a file index. A refresh updates the counts incrementally, subtracting the
changed records' previous fields and adding their new ones, so unchanged records are not recounted. Values of dropped
columns stay in ``cve_fields``, so a column can be restored without reparsing the records.
"""

import hashlib
import re
from collections import Counter
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    col,
    concat,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from patchmine.functions.identifiers import content_digest, is_cve_file
from patchmine.functions.record_leaves import LEGACY_KEY_MARKER, flatten_record
from patchmine.operators.fields import with_metric_values
from patchmine.operators.frames import (
    ColumnSteps,
    count_non_nulls,
    union_by_name,
    apply_column_steps,
)
from patchmine.operators.records import parse_cve_table
from patchmine.plans.background import Background
from patchmine.plans.file_index import FileIndex
from patchmine.sources.json_tree import Checkout, load_checkout_files
from patchmine.sources.key_filters import KeyFilter
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Draft, Snapshot, Store

FIELDS = "cve_fields"
COLUMNS = "cve_wide_columns"
WIDE = "cve_wide"
WIDE_INDEX = FileIndex("cve_wide_changes", "cve_wide_folders")

# Record keys that map to the cve table's typed array columns, and keys whose columns are renamed.
LIST_COLUMNS = {
    "references": "reference_urls",
    "descriptions": "descriptions",
    "problemTypes": "problem_types",
    "impacts": "impacts",
}
RENAMES = {"STATE": "meta_state", "title": "meta_title"}

# Value kinds counted for each field name, in addition to the ``records`` total.
_KIND_BY_COUNT_COLUMN = {
    "lists": "list",
    "numbers": "number",
    "booleans": "boolean",
    "clashes": "repeated",
}

_SCALAR_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


class WideColumn(NamedTuple):
    """A wide table column: its flattened key (``name``), renamed key (``label``) and Parquet name (``stored_as``)."""

    name: str
    label: str
    stored_as: str
    data_type: str


class Layout(NamedTuple):
    """The wide table's columns, and the field names excluded because they are duplicated within a record."""

    columns: list[WideColumn]
    repeated: list[str]

    def fits_rows_of(self, previous: "Layout") -> bool:
        """Return whether rows written with ``previous`` stay valid: retained columns unchanged, new columns null."""
        previous_names = {
            *previous.repeated,
            *(column.name for column in previous.columns),
        }
        previous_storage_names = {
            column.stored_as.lower() for column in previous.columns
        }
        new_columns = set(self.columns) - set(previous.columns)
        return not any(
            column.name in previous_names
            or column.stored_as.lower() in previous_storage_names
            for column in new_columns
        )


def build_wide_table(store: Store, tree: Checkout) -> Snapshot:
    """Build the wide table from a checkout, with one row per parsed CVE record.

    Drops legacy fields, all-null columns, and field names that collide within any record after flattening.
    """
    draft = store.draft()
    tree = load_checkout_files(store.spark, tree)
    with Scratch(store.spark) as scratch, Background(store.spark) as background:
        background.run(
            draft.replace,
            FIELDS,
            _extract_record_fields(parse_cve_table(tree)),
            bucket_by="path",
        )
        files = tree.filter(is_cve_file("path")).withColumn(
            "seq", lit(None).cast("bigint")
        )
        WIDE_INDEX.write(draft, scratch.stage(_select_file_versions(files)), background)
    layout = _write_layout(draft, _count_field_names(draft.read(FIELDS)))
    row_count = draft.replace(WIDE, _to_wide_table(draft.read(FIELDS), layout))
    return draft.publish(
        rows=row_count, columns=len(layout.columns), repeated_names=layout.repeated
    )


def refresh_wide_table(store: Store, feed: DataFrame) -> Snapshot:
    """Merge a change feed batch into the wide table. The result matches a full rebuild from the updated tree.

    Columns are added and dropped without rewriting unchanged rows. The table is fully rewritten only if a dropped
    column is restored, or a column changes type or name.
    """
    before = store.snapshot()
    return _merge_files(before, WIDE_INDEX.changes_in_feed(before, feed))


def collect_wide_table(store: Store, tree: Checkout) -> Snapshot:
    """Merge the checkout's changed CVE files into the wide table, or build the table if it does not exist."""
    before = store.snapshot()
    if not WIDE_INDEX.exists_in(before):
        return build_wide_table(store, tree)
    with Scratch(store.spark) as scratch:
        return _merge_files(
            before, WIDE_INDEX.changes_in_checkout(before, tree, scratch)
        )


def collect_wide_paths(store: Store, root: str, paths: DataFrame) -> Snapshot:
    """Like ``collect_wide_table``, but check only the files under ``root`` listed in the ``path`` column of ``paths``."""
    before = store.snapshot()
    if not WIDE_INDEX.exists_in(before):
        return build_wide_table(store, root)
    return _merge_files(before, WIDE_INDEX.changes_at_paths(before, root, paths))


def withdraw_wide_rows(draft: Draft, ids: DataFrame, scratch: Scratch) -> None:
    """Delete the wide table rows whose ``cve_id`` is in ``ids``, and drop any columns that only those rows populate.

    Their files stay in the index, so the records are reinserted only if the files change.
    """
    matched_fields = draft.search(FIELDS, KeyFilter.of(ids)).join(
        ids, "cve_id", "left_semi"
    )
    previous_fields, count = scratch.stage_and_count(
        matched_fields.select("path", "keys")
    )
    if count:
        _merge_fields(
            draft, matched_fields.limit(0), previous_fields, _read_layout(draft)
        )


def wide_column_counts(snapshot: Snapshot) -> DataFrame:
    """Return ``column_name`` and the non-null count (``filled``) for each wide table column except ``path``."""
    wide_df = snapshot.read(WIDE)
    return count_non_nulls(wide_df, _get_column_labels(wide_df))


def wide_row_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return ``path``, ``cve_id``, the merge ``action`` and ``filled_columns`` for each wide table row in ``after``."""
    wide_df = after.read(WIDE)
    non_null_labels = array(
        *(
            when(isnotnull(name), label)
            for name, label in _get_column_labels(wide_df).items()
        )
    ).cast("array<string>")
    rows = wide_df.select(
        "path", sort_array(array_compact(non_null_labels)).alias("filled_columns")
    )
    previous_digests = before.read(FIELDS).select("path", col("digest").alias("old"))
    action = (
        when(isnull("old"), "inserted")
        .when(col("old") != col("digest"), "updated")
        .otherwise("kept")
    )
    actions = (
        after.read(FIELDS)
        .join(previous_digests, "path", "left")
        .select("path", "cve_id", action.alias("action"))
    )
    return actions.join(rows, "path")


def _get_column_labels(wide_df: DataFrame) -> dict[str, str]:
    return {
        column.name: column.metadata["label"]
        for column in wide_df.schema
        if "label" in column.metadata
    }


def _select_file_versions(files: DataFrame, *extra_columns: str) -> DataFrame:
    return files.select(
        "path", "seq", content_digest("content").alias("digest"), *extra_columns
    )


def _merge_files(before: Snapshot, changed_files: DataFrame) -> Snapshot:
    """Merge the changed files detected by ``WIDE_INDEX`` and publish. Return ``before`` if there are none."""
    store, draft = before.store, before.next_draft()
    with Scratch(store.spark) as scratch, Background(store.spark) as background:
        changed_files, count = scratch.stage_and_count(changed_files)
        if not count:
            return before
        previous_layout_future = background.run(_read_layout, before)
        previous_fields_future = background.run(
            _stage_previous_fields, before, changed_files.select("path"), scratch
        )
        WIDE_INDEX.merge(
            draft, _select_file_versions(changed_files, "former"), background
        )
        fields = scratch.stage(_extract_record_fields(parse_cve_table(changed_files)))
        layout = _merge_fields(
            draft,
            fields,
            previous_fields_future.result(),
            previous_layout_future.result(),
        )
    return draft.publish(
        changed_files=count, columns=len(layout.columns), repeated_names=layout.repeated
    )


def _merge_fields(
    draft: Draft, fields: DataFrame, previous_fields: DataFrame, previous_layout: Layout
) -> Layout:
    """Replace the records in ``previous_fields`` with ``fields`` in all three tables, and return the new layout."""
    paths = previous_fields.select("path")
    draft.merge(FIELDS, fields, paths)
    layout = _write_layout(
        draft,
        draft.read(COLUMNS),
        _count_field_names(fields),
        _count_field_names(previous_fields, sign=-1),
    )
    rows = _to_wide_table(fields, layout)
    if layout.fits_rows_of(previous_layout) and not draft.dropped_among(
        WIDE, rows.columns
    ):
        draft.keep_columns(WIDE, rows.columns)
        draft.merge(WIDE, rows, paths)
    else:
        draft.replace(WIDE, _to_wide_table(draft.read(FIELDS), layout))
    return layout


def _extract_record_fields(cves: DataFrame) -> DataFrame:
    """Return each record's typed arrays, its populated or duplicated ``keys``, and its ``values`` as flat JSON."""
    flattened_df = with_metric_values(
        cves.withColumn("leaves", flatten_record("content"))
    )
    digest = content_digest("content").alias("digest")
    return apply_column_steps(flattened_df, _field_steps()).select(
        "path", "cve_id", digest, *LIST_COLUMNS.values(), "keys", "values"
    )


@cache
def _field_steps() -> ColumnSteps:
    def to_entry(leaf: Column) -> Column:
        return struct(
            *[leaf[field].alias(field) for field in ("name", "value_type", "text")]
        )

    def make_key(name: Column, kind: Column) -> Column:
        return struct(name.alias("name"), kind.alias("kind"))

    def is_first_non_legacy_metric(metric: Column, index: Column) -> Column:
        is_first = (
            array_position(col("metric_values.name"), metric["name"]) == index + 1
        )
        return is_first & ~metric["name"].contains(LEGACY_KEY_MARKER)

    metrics = F.filter("metric_values", is_first_non_legacy_metric)
    duplicate_names = array_distinct(
        F.filter("names", lambda name, index: name == get("names", index + 1))
    )
    excluded_names = concat("repeated", lit(list(LIST_COLUMNS)))
    list_keys = [
        when(isnotnull(column), make_key(lit(name), lit("list")))
        for name, column in LIST_COLUMNS.items()
    ]
    keys = concat(
        transform(
            "scalars", lambda entry: make_key(entry["name"], entry["value_type"])
        ),
        transform("repeated", lambda name: make_key(name, lit("repeated"))),
        array_compact(array(*list_keys)),
    )
    return (
        {
            "entries": concat(
                transform("leaves", to_entry), transform(metrics, to_entry)
            )
        },
        {"names": sort_array("entries.name")},
        {"repeated": duplicate_names},
        {
            "scalars": F.filter(
                "entries", lambda entry: ~array_contains(excluded_names, entry["name"])
            )
        },
        {
            "keys": keys,
            "values": to_json(map_from_arrays("scalars.name", "scalars.text")),
        },
    )


def _stage_previous_fields(
    snapshot: Snapshot, paths: DataFrame, scratch: Scratch
) -> DataFrame:
    stored_fields = snapshot.search(FIELDS, KeyFilter.of_ids(paths))
    return scratch.stage(
        stored_fields.select("path", "keys").join(paths, "path", "left_semi")
    )


def _count_field_names(fields: DataFrame, sign: int = 1) -> DataFrame:
    """Return one row of count deltas per record and field name. Pass ``sign=-1`` to subtract the records."""
    kind_deltas = [
        when(col("kind") == kind, sign).otherwise(0).alias(name)
        for name, kind in _KIND_BY_COUNT_COLUMN.items()
    ]
    return fields.select(inline("keys")).select(
        "name", lit(sign).alias("records"), *kind_deltas
    )


def _write_layout(draft: Draft, *counts: DataFrame) -> Layout:
    """Aggregate ``counts`` into ``cve_wide_columns`` and return the layout derived from it."""
    sums = [F.sum(name).alias(name) for name in ("records", *_KIND_BY_COUNT_COLUMN)]
    data_type = expr(
        "CASE records WHEN lists THEN 'list' WHEN numbers THEN 'double' WHEN booleans THEN 'boolean' ELSE 'string' END"
    )
    field_counts = (
        union_by_name(counts).groupBy("name").agg(*sums).filter("records > 0")
    )
    draft.replace(COLUMNS, field_counts.withColumn("data_type", data_type))
    return _read_layout(draft)


def _read_layout(snapshot: Snapshot) -> Layout:
    field_counts = sorted(snapshot.read(COLUMNS).collect())
    types = {
        row["name"]: row["data_type"] for row in field_counts if not row["clashes"]
    }
    labels = {
        name: name if RENAMES.get(name) in types else RENAMES.get(name, name)
        for name in types
    }

    # Spark and Parquet readers are case-insensitive, and other tools mishandle special characters in column names.
    label_counts = Counter(label.lower() for label in ("path", *labels.values()))

    def to_storage_name(label: str) -> str:
        if label_counts[label.lower()] == 1 and re.fullmatch(
            r"[A-Za-z]\w*", label, re.ASCII
        ):
            return label
        sanitized = re.sub(r"\W", "_", label, flags=re.ASCII)
        return f"{sanitized}_{hashlib.sha256(label.encode()).hexdigest()[:8]}"

    columns = [
        WideColumn(name, label, to_storage_name(label), types[name])
        for name, label in labels.items()
    ]
    return Layout(
        columns, repeated=[row["name"] for row in field_counts if row["clashes"]]
    )


def _to_wide_table(fields: DataFrame, layout: Layout) -> DataFrame:
    """Expand each record's JSON ``values`` into typed columns. No pivot is needed, as each record is a single row."""
    list_columns = [
        col(LIST_COLUMNS[column.name]).alias(
            column.stored_as, metadata={"label": column.label}
        )
        for column in layout.columns
        if column.data_type == "list"
    ]
    scalar_columns = [column for column in layout.columns if column.data_type != "list"]
    json_schema = StructType(
        [StructField(column.name, StringType()) for column in scalar_columns]
    )
    storage_schema = StructType(
        [
            StructField(
                column.stored_as,
                _SCALAR_TYPES[column.data_type],
                metadata={"label": column.label},
            )
            for column in scalar_columns
        ]
    )
    row = from_json("values", json_schema).cast(storage_schema)
    return (
        fields.select("path", *list_columns, inline(array(row)))
        if scalar_columns
        else fields.select("path", *list_columns)
    )
