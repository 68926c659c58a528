"""Compare a checkout with an earlier one top-down using a hash tree: ID ranges, then folders, then files.

A folder's digest is the XOR of 128-bit hashes of its files' paths and digests. XOR is order-independent, supports
partial aggregation before the shuffle, and lets a file be removed by XORing it in again. It detects any change except
a deliberately crafted collision. A folder that spans several ID ranges, as in a flat checkout, is treated as a
separate folder per range.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    left,
    length,
    lit,
    regexp_count,
    substring_index,
    xxhash64,
)

from patchmine.functions.identifiers import id_range

FOLDER_KEY = ["id_range", "folder"]

# Maximum number of folder prefixes pushed down to a scan. Above this limit, ancestor folders are used instead.
MAX_PREFIXES = 64

_DIGEST_COLUMNS = ("digest_high", "digest_low")


def compute_digest_terms(files: DataFrame) -> DataFrame:
    """Compute each file's XOR term for its folder digest. Files with a null ``digest`` are absent and are skipped."""
    hash_cols = [
        xxhash64(lit(name), "path", "digest").alias(name) for name in _DIGEST_COLUMNS
    ]
    return files.filter("digest IS NOT NULL").select(*_folder_key(), *hash_cols)


def aggregate_folder_digests(*terms: DataFrame) -> DataFrame:
    """XOR file terms or complete digests per folder, dropping folders where the result is zero.

    Passing the digests of two checkouts therefore returns the folders that differ.
    """
    combined = (
        reduce(DataFrame.unionByName, terms)
        .groupBy(FOLDER_KEY)
        .agg(*(bit_xor(n).alias(n) for n in _DIGEST_COLUMNS))
    )
    return combined.filter(" OR ".join(f"{name} != 0" for name in _DIGEST_COLUMNS))


def filter_files_in_folders(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the files whose ``path`` is a direct child of one of the folders."""
    return (
        files.select("*", *_folder_key())
        .join(folders, FOLDER_KEY, "left_semi")
        .drop(*FOLDER_KEY)
    )


def folder_depth() -> Column:
    return regexp_count("folder", lit("/"))


def build_path_prefix_filter(folders: DataFrame, max_depth: int | None) -> Column:
    """Build a ``path`` filter at the deepest level where at most ``MAX_PREFIXES`` prefixes cover all the folders.

    If the checkout was written sorted by path, predicate pushdown lets Parquet skip entire row groups.
    """
    for depth in range(max_depth or 1, 0, -1):
        ancestors = (
            folders.select(substring_index("folder", "/", depth))
            .distinct()
            .take(MAX_PREFIXES + 1)
        )
        if len(ancestors) <= MAX_PREFIXES:
            return reduce(
                operator.or_,
                (col("path").startswith(prefix) for (prefix,) in ancestors),
                lit(False),
            )
    return lit(True)


def _folder_key() -> list[Column]:
    folder = left("path", length("path") - length(substring_index("path", "/", -1)))
    return [id_range("path").alias("id_range"), folder.alias("folder")]
