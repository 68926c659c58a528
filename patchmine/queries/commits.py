"""Queries over fetched commit diffs and patches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from patchmine.analytics import fixes
from patchmine.functions.languages import extension, language
from patchmine.operators import diffs
from patchmine.plans.split import split_commits
from patchmine.queries.workspace import create_temp_store
from patchmine.schemas import HUNKS, PATCHES
from patchmine.sources.tables import load_for_parsing, load_table


def validate_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and the file and hunk counts of each fetched diff."""
    return diffs.summarize_diff_validation(
        diffs.validate_commits(load_for_parsing(spark, data_dir, "commit_text"))
    )


def commit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject line of each fetched commit."""
    return diffs.extract_message_and_diff(
        load_table(spark, data_dir, "commit_text")
    ).drop("diff")


def build_patch_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per changed file, and return the table without its raw diff header columns."""
    snapshot = split_commits(
        create_temp_store(spark),
        load_for_parsing(spark, data_dir, "commit_text"),
        [PATCHES],
    )
    return snapshot.read(PATCHES).drop(
        "patch_info", "source_timestamp", "target_timestamp"
    )


def build_hunk_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per hunk, and return the table without its source and target line arrays."""
    snapshot = split_commits(
        create_temp_store(spark),
        load_for_parsing(spark, data_dir, "commit_text"),
        [HUNKS],
    )
    return snapshot.read(HUNKS).drop(*diffs.SIDE_LINE_COLUMNS)


def hunk_side_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and target lines of each hunk, with and without diff markers."""
    return diffs.hunk_rows(_files(spark, data_dir)).select(
        *diffs.HUNK_KEY, *diffs.SIDE_LINE_COLUMNS
    )


def diff_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hunk line, with its kind (added, removed or context) and line numbers."""
    return diffs.explode_diff_lines(_files(spark, data_dir))


def file_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extension, language and change count of each changed file path."""
    path_counts = (
        _files(spark, data_dir).groupBy("file_path").agg(count("*").alias("files"))
    )
    return path_counts.select(
        "file_path",
        extension("file_path").alias("extension"),
        language("file_path").alias("programming_language"),
        "files",
    )


def commit_change_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fetched commit's files by change type, hunks and changed lines."""
    return fixes.commit_change_sizes(_files(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return diffs.changed_files(
        diffs.validate_commits(load_for_parsing(spark, data_dir, "commit_text"))
    )
