"""Column expressions for CVE ids, CWE ids, commit hashes and record file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    contains,
    endswith,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    sha2,
    substring,
    substring_index,
    unhex,
)

# These values determine the partition layout of a store, so changing them requires a full rebuild.
_IDS_PER_RANGE, _RANGES_PER_YEAR = 100_000, 1_000


def id_year(cve_id: Column | str) -> Column:
    """Extract the year from a CVE id's second field, or null if it is not an integer. Not the publication year."""
    return regexp_extract(cve_id, r"^[^-]*-([0-9]+)(?:-|\z)", 1).try_cast("int")


def id_range(key: str) -> Column:
    """Compute the range partition for a column of CVE ids or record paths, or 0 for values with no id.

    ``CVE-2024-300001`` is in range 2024003. Most changes affect recent ids, so they touch few partitions.
    """
    year, number = (
        rf"try_cast(regexp_extract(`{key}`, r'(\d{{4}})-(\d+)\D*\z', {group}) AS long)"
        for group in (1, 2)
    )
    return expr(
        f"int(coalesce({year} * {_RANGES_PER_YEAR} + {number} div {_IDS_PER_RANGE} % {_RANGES_PER_YEAR}, 0))"
    )


def is_json_file(path: Column | str) -> Column:
    return endswith(path, lit(".json"))


def is_cve_file(path: Column | str) -> Column:
    """Return whether a changed path is a CVE record rather than a log, schema or note in the same tree."""
    return is_json_file(path) & contains(path, lit("CVE"))


def json_stem(path: Column | str) -> Column:
    """Return the base name of a path without its ``.json`` extension."""
    return regexp_replace(substring_index(path, "/", -1), r"\.json\z", "")


def cwe_ids(problem_types: Column | str) -> Column:
    """Return the distinct CWE ids in a problem type array, excluding placeholders such as ``unknown``."""
    return array_distinct(F.filter(problem_types, lambda item: item.startswith("CWE-")))


def is_hex_hash(commit_hash: Column | str, min_digits: int = 7) -> Column:
    """Return whether a value is a full or abbreviated git hash of at least ``min_digits`` hex digits."""
    return rlike(commit_hash, lit(rf"^[0-9a-fA-F]{{{min_digits},64}}\z"))


def content_digest(content: Column | str) -> Column:
    """Return the binary SHA-256 digest of a string, used for change detection in place of the full content."""
    return unhex(sha2(content, 256))


def file_id(url: Column | str, file_pos: Column | str) -> Column:
    """Return a 16-digit hex surrogate key for a file in a commit, deterministic across runs and task retries."""
    return substring(sha2(concat_ws(" ", file_pos, url), 256), 1, 16)
