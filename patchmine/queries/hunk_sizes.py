"""Queries on the word counts and lengths of the stored hunks."""

from pyspark.sql import DataFrame, SparkSession

from patchmine.analytics import sizes, sketches
from patchmine.sources.tables import load_for_parsing, load_table


def hunk_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count and word lengths for the removed and added lines of each hunk."""
    return sizes.hunk_word_counts(_load_hunks(spark, data_dir))


def word_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize removed and added word counts per hunk, excluding counts above the 95th percentile."""
    return sizes.word_count_summary(
        sizes.trimmed_word_frequencies(_load_hunks(spark, data_dir))
    )


def word_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each removed and added word count, excluding counts above the 95th percentile."""
    return sizes.word_count_distribution(
        sizes.trimmed_word_frequencies(_load_hunks(spark, data_dir))
    )


def trim_hunks_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out hunks whose removed or added word count exceeds the 95th percentile for their language."""
    return sizes.trim_by_language(_load_hunks(spark, data_dir))


def word_length_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the removed and added words of each hunk by position and compute their length ratios."""
    return sizes.word_length_ratios(_load_hunks(spark, data_dir))


def ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of word length ratios, with words paired within each hunk."""
    return sizes.ratio_histogram(_load_hunks(spark, data_dir))


def ratio_histogram_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of word length ratios, with words paired across the whole table."""
    return sizes.ratio_histogram_global(load_table(spark, data_dir, "stored_hunks"))


def hunk_length_inliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out hunks whose length is an outlier under the interquartile range (IQR) rule."""
    return sizes.hunk_length_inliers(load_table(spark, data_dir, "stored_hunks"))


def hunk_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of hunk lengths, excluding outliers."""
    return sizes.hunk_length_histogram(load_table(spark, data_dir, "stored_hunks"))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper cutoffs of hunk lengths and word counts per language."""
    return sketches.size_quantiles(_load_hunks(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently removed and added words, with approximate counts."""
    return sketches.frequent_words(_load_hunks(spark, data_dir))


def _load_hunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_for_parsing(spark, data_dir, "stored_hunks")
