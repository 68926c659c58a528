"""Detect changes to a record tree by comparing checkouts or reading a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count_distinct,
    expr,
    isnull,
    max_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from patchmine.functions.identifiers import content_digest, is_cve_file
from patchmine.sources.scratch import Scratch

# The bitmap of changed paths has at most 2 ** 21 cells of 64 bits each.
_CELL_BITS = 21


def compute_file_digests(tree: DataFrame) -> DataFrame:
    """Return the ``path`` and content ``digest`` of each file in a tree."""
    return tree.select("path", content_digest("content").alias("digest"))


def with_previous_row(
    files: DataFrame, known: DataFrame, how: str = "left"
) -> DataFrame:
    """Join on ``path`` and add the matching row of ``known`` as the struct column ``former``."""
    return files.join(known.select("path", struct("*").alias("former")), "path", how)


def differing_files(known: DataFrame, digests: DataFrame) -> DataFrame:
    """Return each ``path`` whose ``digest`` differs from ``known``, with its previous row as ``former``.

    ``digest`` is null for deleted files, and ``former`` is null for new files.
    """
    return with_previous_row(digests, known, "full").filter(
        "NOT digest <=> former.digest"
    )


def with_contents(files: DataFrame, tree: DataFrame) -> DataFrame:
    """Add ``content`` from ``tree`` to a materialized table of paths. It is null for paths missing from the tree.

    The tree is prefiltered with a broadcast bitmap of the paths, whose size is bounded regardless of the path count,
    so very little unrelated content is shuffled.
    """
    cell = shiftrightunsigned(xxhash64("path"), 64 - _CELL_BITS)
    bit = expr("shiftleft(1L, int(xxhash64(path) & 63))")
    bitmap = broadcast(files.groupBy(cell.alias("cell")).agg(bit_or(bit).alias("bits")))
    candidates = tree.join(
        bitmap, (cell == col("cell")) & (bit.bitwiseAND(col("bits")) != 0), "left_semi"
    )
    return files.join(candidates.select("path", "content"), "path", "left")


def snapshot_changes(old_tree: DataFrame, new_tree: DataFrame) -> DataFrame:
    """Compare two checkouts by digest and return the ``added``, ``modified`` and ``deleted`` files."""
    change_type = (
        when(isnull("former.digest"), "added")
        .when(isnull("digest"), "deleted")
        .otherwise("modified")
    )
    changed = differing_files(
        compute_file_digests(old_tree), compute_file_digests(new_tree)
    )
    changed = Scratch(new_tree.sparkSession).stage(
        changed.select("path", change_type.alias("change_type"))
    )
    return with_contents(changed, new_tree).withColumn(
        "is_cve_file", is_cve_file("path")
    )


def latest_changes(feed: DataFrame) -> DataFrame:
    """Return the change with the highest ``seq`` for each CVE file."""
    change = struct("seq", "change_type", "content")
    latest = (
        feed.filter(is_cve_file("path"))
        .groupBy("path")
        .agg(max_by(change, "seq").alias("change"))
    )
    return latest.select("path", "change.*")


def latest_changes_with_versions(feed: DataFrame) -> DataFrame:
    """Return ``latest_changes`` with the number of distinct changes per file as ``versions``."""
    # Aggregate separately: a combined distinct count would send every version's content through an extra shuffle.
    versions = (
        feed.filter(is_cve_file("path"))
        .groupBy("path")
        .agg(count_distinct("seq").alias("versions"))
    )
    return latest_changes(feed).join(versions, "path")


def get_unapplied_changes(feed: DataFrame, applied: DataFrame) -> DataFrame:
    """Return ``path``, ``seq``, new ``content`` (null for a deletion) and ``former`` row of files with newer changes.

    ``applied`` holds the high-water mark of ``seq`` per path. Changes at or below it are duplicates or late
    arrivals, and must not overwrite newer data.
    """
    content = when(col("change_type") != "deleted", col("content")).alias("content")
    unapplied = with_previous_row(latest_changes(feed), applied).filter(
        "former.seq IS NULL OR seq > former.seq"
    )
    return unapplied.select("path", "seq", content, "former")
