"""Index for looking up CVEs and their fix commits by vendor, product and version."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    inline,
    inline_outer,
    sort_array,
    when,
)

from patchmine.functions.identifiers import is_json_file
from patchmine.functions.json_values import parse_object
from patchmine.operators.frames import with_pushdown_barrier
from patchmine.operators.links import extract_commit_links
from patchmine.operators.records import passes_commit_gate
from patchmine.operators.skew import hot_keys, salted_join
from patchmine.schemas import PRODUCT_INDEX
from patchmine.sources.scratch import Scratch
from patchmine.sources.store import Snapshot, Store

ENTRY_COLUMNS = (
    "vendor",
    "product",
    "version",
    "version_status",
    "less_than",
    "less_than_or_equal",
    "cve_id",
)

_RECORD_SCHEMA = """struct<
    cveMetadata: struct<cveId: string>,
    containers: struct<cna: struct<
        references: array<struct<url: string>>,
        affected: array<struct<
            vendor: string,
            product: string,
            versions: array<struct<version: string, status: string, lessThan: string, lessThanOrEqual: string>>>>>>>"""


def build_product_index(store: Store, tree: DataFrame) -> Snapshot:
    """Publish one row per distinct ``ENTRY_COLUMNS`` tuple in the valid records, with its CVE's sorted ``commit_urls``.

    Records are included even if they cite no commit, and a product without versions yields one row with null version
    columns. Names and versions are stored verbatim, without normalization. The tree is read and parsed once.
    """
    draft = store.draft()
    with Scratch(store.spark) as scratch:
        records = scratch.stage(_parse_affected_products(tree))
        entries = _explode_product_versions(records)
        urls_by_cve = (
            extract_commit_links(records)
            .groupBy("cve_id")
            .agg(sort_array(collect_set("url")).alias("urls"))
        )
        entries_with_urls = salted_join(
            entries.distinct(),
            urls_by_cve,
            "cve_id",
            "left",
            hot_keys(entries, "cve_id"),
        )
        index_rows = entries_with_urls.select(
            *ENTRY_COLUMNS, coalesce("urls", array()).alias("commit_urls")
        )
        draft.replace(
            PRODUCT_INDEX, index_rows.sortWithinPartitions("product", "vendor")
        )
    return draft.publish(**draft.shapes(PRODUCT_INDEX))


def find_product_fixes(
    index: DataFrame,
    product: str,
    vendor: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Return the entries that match exactly. Bloom filters and sorted pages let the scan skip nearly all other rows."""
    filters = {"product": product, "vendor": vendor, "version": version}
    for column, value in filters.items():
        if value is not None:
            index = index.filter(col(column) == value)
    return index


def _parse_affected_products(tree: DataFrame) -> DataFrame:
    """Parse each record's ``affected`` products, plus its ``reference_urls`` if it qualifies for commit linking."""
    parsed = with_pushdown_barrier(
        tree.filter(is_json_file("path")),
        record=parse_object("content", _RECORD_SCHEMA),
    )
    return parsed.select(
        "path",
        col("record.cveMetadata.cveId").alias("cve_id"),
        col("record.containers.cna.affected"),
        when(passes_commit_gate(), col("record.containers.cna.references.url")).alias(
            "reference_urls"
        ),
    ).dropna(subset="cve_id")


def _explode_product_versions(records: DataFrame) -> DataFrame:
    products = records.select("cve_id", inline("affected"))
    return products.select(
        "vendor", "product", inline_outer("versions"), "cve_id"
    ).toDF(*ENTRY_COLUMNS)
