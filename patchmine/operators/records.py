"""Parse the files of a record tree (``path``, ``content``) into typed CVE rows, without any shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    flatten,
    from_json,
    lit,
    when,
)

from patchmine.functions.identifiers import (
    content_digest,
    id_year,
    is_json_file,
    json_stem,
)
from patchmine.functions.json_values import parse_object
from patchmine.functions.text_values import iso_timestamp
from patchmine.functions.urls import extract_urls, has_commit_url
from patchmine.operators.frames import with_pushdown_barrier
from patchmine.schemas import RECORD_SCHEMA

CVE_COLUMNS = (
    "path",
    "cve_id",
    "id_year",
    "state",
    "assigner_short_name",
    "date_published",
    "date_updated",
    "meta_title",
    "descriptions",
    "reference_urls",
    "problem_types",
    "impacts",
    "metrics",
    "content",
)
TREE_FILE_COLUMNS = ("path", "seq", "digest", "status", "cve_id")


def catalog(tree: DataFrame) -> DataFrame:
    """List every CVE in the tree based on file name alone. Used as the denominator for coverage."""
    stems = tree.filter(is_json_file("path")).select(
        "path", json_stem("path").alias("cve_id")
    )
    return stems.filter(col("cve_id").rlike("(?i)cve")).withColumn(
        "id_year", id_year("cve_id")
    )


@cache
def passes_commit_gate() -> Column:
    """Return the commit prefilter, a cheap text predicate that skips JSON parsing for two thirds of a tree."""
    return is_json_file("path") & has_commit_url("content")


def find_commit_mentions(tree: DataFrame) -> DataFrame:
    """Return the files that pass the commit prefilter, with their URL count and the URLs containing ``commit``."""
    file_urls = tree.filter(passes_commit_gate()).select(
        "path", extract_urls("content").alias("urls")
    )
    return file_urls.select(
        "path",
        array_size("urls").alias("url_count"),
        F.filter("urls", lambda url: url.contains("commit")).alias("commit_urls"),
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Add the typed CVE columns and a ``status``: ``malformed``, ``no_id``, ``no_cna`` or ``ok``.

    All rows are kept, so a bad file never fails the job. Rows with null content get null in every added column.
    """
    return (
        with_pushdown_barrier(files, record=_parse_record_json())
        .withColumns(_typed_columns())
        .drop("record")
    )


def parse_prefiltered_records(tree: DataFrame) -> DataFrame:
    """Apply ``parse_records`` to the files that pass the commit prefilter."""
    return parse_records(tree.filter(passes_commit_gate()))


def digest_and_parse_files(files: DataFrame) -> DataFrame:
    """Add a ``digest`` to every file and parse those that pass the commit prefilter. Null content marks a deletion."""
    filtered_content = when(passes_commit_gate(), col("content"))
    return parse_records(
        files.withColumns(
            {"digest": content_digest("content"), "content": filtered_content}
        )
    )


def cve_rows(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the valid parsed records as rows of the cve table."""
    return records.filter("status = 'ok'").select(*CVE_COLUMNS, *passthrough_cols)


def parse_cve_table(tree: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one typed row per valid file that mentions a commit, keeping the input's ``passthrough_cols``."""
    return cve_rows(parse_prefiltered_records(tree), *passthrough_cols)


def record_rejects(records: DataFrame) -> DataFrame:
    """Build reject rows for invalid records. JSON without a CVE id is not a record, so it is not reported."""
    invalid_records = records.filter("status IN ('malformed', 'no_cna')")
    return invalid_records.selectExpr(
        "'record' AS stage", "path AS item", "status AS reason"
    )


@cache
def _parse_record_json() -> Column:
    return parse_object("content", RECORD_SCHEMA)


@cache
def _typed_columns() -> dict[str, Column]:
    metadata = col("record.cveMetadata")
    cna = col("record.containers.cna")
    status = (
        when(col("content").isNull(), None)
        .when(col("record").isNull(), "malformed")
        .when(metadata["cveId"].isNull(), "no_id")
        .when(cna.isNull(), "no_cna")
        .otherwise("ok")
    )
    return {
        "status": status,
        "cve_id": metadata["cveId"],
        "id_year": id_year(metadata["cveId"]),
        "state": metadata["state"],
        "assigner_short_name": metadata["assignerShortName"],
        "date_published": iso_timestamp(metadata["datePublished"]),
        "date_updated": iso_timestamp(metadata["dateUpdated"]),
        "meta_title": cna["title"],
        "descriptions": _null_if_empty(cna["descriptions"]["value"]),
        "reference_urls": _null_if_empty(cna["references"]["url"]),
        "problem_types": _weakness_ids(cna["problemTypes"]),
        "impacts": _attack_pattern_ids(cna["impacts"]),
        "metrics": cna["metrics"],
    }


def _null_if_empty(values: Column) -> Column:
    return when(array_size(values) > 0, values)


def _weakness_ids(problem_types: Column) -> Column:
    descriptions = flatten(array_compact(problem_types["descriptions"]))
    cwe_ids = _null_if_empty(array_compact(descriptions["cweId"]))
    return when(array_size(problem_types) > 0, coalesce(cwe_ids, array(lit("unknown"))))


def _attack_pattern_ids(impacts_json: Column) -> Column:
    # An array schema also accepts a single JSON object.
    entries = from_json(impacts_json, "array<struct<capecId: string>>")
    return when(
        ~impacts_json.rlike(r"^(?:\[\s*\]|\{\s*\})\z"),
        array_compact(entries["capecId"]),
    )
