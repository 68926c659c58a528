import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patchmine.analytics import sizes, trends
from patchmine.functions.words import words
from patchmine.operators.distributions import histogram
from patchmine.operators.sequences import zip_across_rows
from tests import samples
from tests.helpers import evaluate, create_df, rows, settings


def create_hunks_df(spark, *overrides):
    defaults = {"file_id": "f", "programming_language": "C"}
    return samples.stored(
        spark,
        "hunks",
        [{**defaults, "hunk_pos": pos, **row} for pos, row in enumerate(overrides)],
    )


def test_words_matches_python_str_split(spark):
    unicode_text = "a".join(
        chr(code) for code in range(sys.maxunicode // 8) if not 0xD800 <= code <= 0xDFFF
    )
    actual = evaluate(
        spark, words, [[unicode_text], ["one", None, "", "two"], None], "array<string>"
    )
    assert actual == [unicode_text.split(), ["one", "two"], []]


def test_word_count_summary_matches_numpy(spark):
    counts = np.random.default_rng(5).geometric(0.1, 201) - 1
    hunks_df = create_hunks_df(
        spark, *[{"added_lines": ["w " * count]} for count in counts]
    )
    cutoff = np.quantile(counts, 0.95)
    trimmed = counts[counts <= cutoff]
    added, removed = rows(
        sizes.word_count_summary(sizes.trimmed_word_frequencies(hunks_df))
    )
    quantiles = np.quantile(trimmed, [0, 0.25, 0.5, 0.75, 1])
    assert added[1:] == pytest.approx(
        (cutoff, len(trimmed), trimmed.mean(), trimmed.std(ddof=1), *quantiles)
    )
    assert removed == ("removed_lines", 0, 201, *[0] * 7)


def test_trim_uses_per_language_cutoff(spark):
    c_hunks = [{"added_lines": ["w " * count]} for count in (1, 2, 3, 4, 5, 100)]
    hunks_df = create_hunks_df(
        spark, *c_hunks, {"added_lines": ["w " * 500], "programming_language": "Go"}
    )
    assert rows(
        sizes.trim_by_language(hunks_df), "added_words", F.round("added_cutoff", 6)
    ) == [
        *[(count, 76.25) for count in range(1, 6)],
        (500, 500.0),
    ]


def test_histogram_matches_numpy_on_bin_edges(spark):
    ratios = [added / removed for added in range(1, 60) for removed in range(1, 60)]
    ratios_df = create_df(spark, "ratio double", [(ratio,) for ratio in ratios])
    counts, edges = np.histogram(ratios, bins=50, range=(0, 2))
    assert rows(histogram(ratios_df, col("ratio"), 0, 2, 50, "n")) == list(
        zip(range(50), edges, edges[1:], counts)
    )


@pytest.mark.parametrize("lengths", [[7], list(range(3, 39))])
def test_hunk_length_histogram_matches_numpy(spark, lengths):
    hunks_df = create_hunks_df(
        spark, *[{"hunk_length": length} for length in (*lengths * 9, None, 5000)]
    )
    counts, edges = np.histogram(lengths * 9, bins=100)
    assert rows(sizes.hunk_length_histogram(hunks_df)) == list(
        zip(range(100), edges, edges[1:], counts)
    )


def test_inlier_bounds(spark):
    hunks_df = create_hunks_df(
        spark, *[{"hunk_length": length} for length in (1, 2, 3, 4, 5, 100, None)]
    )
    inliers = rows(
        sizes.hunk_length_inliers(hunks_df), "hunk_length", "lower_bound", "upper_bound"
    )
    assert inliers == [(length, -1.5, 8.5) for length in range(1, 6)]


@pytest.mark.parametrize("block_size", [1, 7])
def test_zips_array_elements_across_rows_blocks_and_partitions(spark, block_size):
    rng = random.Random(2)
    counter = iter(range(10**6))

    def make_random_array():
        return [next(counter) for _ in range(rng.choice([0, 0, 1, 3, 7, 40]))]

    ordered_rows = [
        (key, make_random_array(), make_random_array()) for key in range(150)
    ]
    df = create_df(
        spark,
        "key int, a array<int>, b array<int>",
        rng.sample(ordered_rows, len(ordered_rows)),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pairs = rows(
            zip_across_rows(df, ["key"], block_size, left=col("a"), right=col("b"))
        )
    assert pairs == list(
        zip(
            *[
                [item for row in ordered_rows for item in row[col_index]]
                for col_index in (1, 2)
            ]
        )
    )


def test_trends_by_position_and_by_calendar_year(spark):
    years_df = create_df(
        spark,
        "id_year int, total bigint, included bigint",
        [(2018, 2, 1), (2020, 4, 1), (2022, 6, 1)],
    )
    assert rows(trends.yearly_trend(years_df), "slope", "fitted") == [
        (2, 2),
        (2, 4),
        (2, 6),
    ]
    assert rows(trends.series_trends(years_df), "series", "slope") == [
        ("included", 0),
        ("total", 1),
    ]
    assert rows(
        trends.yearly_trend(years_df.limit(1)), "slope", "intercept", "fitted"
    ) == [(None, None, None)]
