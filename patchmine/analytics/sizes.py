"""Hunk size distributions, measured in lines and words."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, transform, when

from patchmine.functions.words import word_count, word_lengths, words
from patchmine.operators import distributions
from patchmine.operators.distributions import (
    FREQUENCY,
    build_frequency_table,
    histogram,
    quantile,
)
from patchmine.operators.sequences import zip_across_rows, zip_within_rows
from patchmine.sources.scratch import Scratch

CATEGORIES = ("removed_lines", "added_lines")

_RATIO_BINS = {"low": 0, "high": 2, "bins": 50, "count_as": "pairs"}


def hunk_words(hunks: DataFrame) -> DataFrame:
    """Unpivot each hunk into two rows, one per ``category``, and tokenize the lines into ``word_list``."""
    lines = hunks.unpivot(
        ["file_id", "hunk_pos"], list(CATEGORIES), "category", "lines"
    )
    return lines.select(
        "file_id", "hunk_pos", "category", words("lines").alias("word_list")
    )


def hunk_word_counts(hunks: DataFrame) -> DataFrame:
    """Return the word count (``words``) and ``word_lengths`` per hunk and category."""
    measures = {
        "words": array_size("word_list"),
        "word_lengths": transform("word_list", lambda word: F.length(word)),
    }
    return hunk_words(hunks).withColumns(measures).drop("word_list")


def trimmed_word_frequencies(hunks: DataFrame, q: float = 0.95) -> DataFrame:
    """Build the frequency table of hunk word counts, dropping values above each category's ``q`` quantile."""
    frequencies = build_frequency_table(hunk_word_counts(hunks), "words", "category")
    return distributions.trim_upper_quantile(frequencies, "words", q, "category")


def word_count_distribution(trimmed: DataFrame) -> DataFrame:
    """Return the number of hunks per category and word count, given ``trimmed_word_frequencies`` output."""
    return trimmed.select("category", "words", col(FREQUENCY).alias("hunks"))


def word_count_summary(trimmed: DataFrame) -> DataFrame:
    """Summarize ``trimmed_word_frequencies`` per category: count, mean, standard deviation, range and quartiles."""
    return trimmed.groupBy("category", "cutoff").agg(
        F.sum(FREQUENCY).alias("hunks"),
        distributions.mean("words").alias("mean"),
        distributions.sample_stddev("words").alias("std"),
        F.min("words").alias("min_words"),
        quantile("words", 0.25).alias("q1"),
        quantile("words", 0.5).alias("median"),
        quantile("words", 0.75).alias("q3"),
        F.max("words").alias("max_words"),
    )


def trim_by_language(hunks: DataFrame, q: float = 0.95) -> DataFrame:
    """Keep hunks whose removed and added word counts are both at or below their language's ``q`` quantile."""
    scratch = Scratch(hunks.sparkSession)
    sides = ("removed", "added")
    counts = scratch.stage(
        hunks.select(
            "file_id",
            "hunk_pos",
            "programming_language",
            *[word_count(f"{side}_lines").alias(f"{side}_words") for side in sides],
        )
    )
    stacked = counts.unpivot(
        "programming_language", [f"{side}_words" for side in sides], "side", "words"
    )
    frequencies = build_frequency_table(
        stacked, "words", "programming_language", "side"
    ).withColumns(
        {side: when(col("side") == f"{side}_words", col("words")) for side in sides}
    )
    # Materialize the cutoffs so Spark knows they are small (one row per language) and never shuffles hunks by language.
    cutoffs = scratch.stage(
        frequencies.groupBy("programming_language").agg(
            *[quantile(side, q).alias(f"{side}_cutoff") for side in sides]
        )
    )
    within_cutoff = [col(f"{side}_words") <= col(f"{side}_cutoff") for side in sides]
    trimmed = counts.join(cutoffs, "programming_language").filter(
        within_cutoff[0] & within_cutoff[1]
    )
    return trimmed.select(*counts.columns, "removed_cutoff", "added_cutoff")


def word_length_ratios(hunks: DataFrame) -> DataFrame:
    """Pair each hunk's removed and added words by position, and return their lengths and the added / removed ratio."""
    lengths = hunks.withColumns(_word_length_columns())
    pairs = zip_within_rows(
        lengths, "removed_length", "added_length", "file_id", "hunk_pos"
    )
    return _with_length_ratio(pairs.withColumnRenamed("position", "word_pos"))


def ratio_histogram(hunks: DataFrame) -> DataFrame:
    """Compute a 50-bin histogram of ``word_length_ratios`` from 0 to 2."""
    return histogram(word_length_ratios(hunks), col("ratio"), **_RATIO_BINS)


def ratio_histogram_global(hunks: DataFrame) -> DataFrame:
    """Like ``ratio_histogram``, but pair words across hunk boundaries, ordered by file id and hunk position."""
    pairs = zip_across_rows(hunks, ["file_id", "hunk_pos"], **_word_length_columns())
    return histogram(_with_length_ratio(pairs), col("ratio"), **_RATIO_BINS)


def hunk_length_inliers(hunks: DataFrame) -> DataFrame:
    """Filter out hunks whose length is an outlier under the interquartile range (IQR) rule."""
    return distributions.filter_iqr_inliers(
        hunks.select("file_id", "hunk_pos", "hunk_length"), "hunk_length"
    )


def hunk_length_histogram(hunks: DataFrame, bins: int = 100) -> DataFrame:
    """Compute an equal-width histogram over the range of ``hunk_length_inliers``; empty if there are no lengths."""
    frequencies = distributions.trim_iqr_outliers(
        build_frequency_table(hunks, "hunk_length"), "hunk_length"
    ).toArrow()
    inliers = hunks.sparkSession.createDataFrame(frequencies)
    length = col("hunk_length")
    low, high = pc.min_max(frequencies["hunk_length"]).as_py().values()
    if low is None:
        return histogram(inliers, length, 0, 1, bins, "hunks").limit(0)
    margin = 0.5 if low == high else 0
    return histogram(
        inliers, length, low - margin, high + margin, bins, "hunks", col(FREQUENCY)
    )


def _word_length_columns() -> dict:
    return {
        "removed_length": word_lengths("removed_lines"),
        "added_length": word_lengths("added_lines"),
    }


def _with_length_ratio(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("ratio", col("added_length") / col("removed_length"))
