"""Detect and collapse periodic runs: spans that repeat a word sequence, as in spam and degenerate model output.

Every run has a period that is the longest Lyndon word starting at its position, under either the word order or its
reverse (Bannai et al., "The 'runs' theorem", 2017). This leaves only two candidates per word. Each is extended to the
right with the suffix tree of the text and to the left with that of the reversed text, in constant time for any period.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    expr,
    format_string,
    get,
    sha2,
    transform,
    when,
)

from patchmine.llm.documents import doc_id, compute_text_metrics
from patchmine.llm.suffix_trees import SuffixTrees
from patchmine.llm.words import NON_SPACE, counts_to_offsets, tokenize_words

RUN_FIELDS = ("start", "length", "period")
RUN_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

_VECTORIZED_JUMP_ROUNDS = 8


def find_runs(
    documents: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the full text's ``runs`` sorted by start and period, and the ``collapsed`` text.

    Words are split on ASCII whitespace, indexed from 0, and compared exactly. A run is a maximal span of at least
    ``min_words`` words that repeats its smallest ``period`` at least ``min_repeats`` times. Runs may overlap or nest.
    ``collapsed`` drops every word that follows the first period of any run and joins the rest with single spaces.

    Produces one row per input row, regardless of id, without a shuffle. A text that is null or has no words has no
    runs and collapses to an empty string. Other columns are ignored, and empty input produces no rows.
    """
    if min_repeats < 2:
        raise ValueError("a run has its period at least twice")

    def process_batch(texts: pa.Array) -> list:
        words = tokenize_words(texts, NON_SPACE, lower=False)
        strings = words.strings()
        word_ids = strings.dictionary_encode().indices.to_numpy()
        starts, lengths, periods = compute_runs(
            word_ids, words.borders, min_repeats, min_words
        )

        fields = [starts - words.borders[words.owners[starts]], lengths, periods]
        runs = pa.StructArray.from_arrays(fields, RUN_FIELDS)
        keep_mask = ~_coverage_mask(starts + periods, starts + lengths, len(word_ids))
        remaining_words = pa.ListArray.from_arrays(
            counts_to_offsets(keep_mask)[words.borders], strings.filter(keep_mask)
        )
        runs_per_text = pa.ListArray.from_arrays(
            np.searchsorted(starts, words.borders), runs
        )
        return [words.counts, runs_per_text, pc.binary_join(remaining_words, " ")]

    return compute_text_metrics(
        documents.select(doc_id(), "text"), process_batch, RUN_SCHEMA
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio, compared exactly, or null if there are no runs."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_exponent)


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Summarise each ``find_runs`` row as ``n_runs``, the most repeated run, and hashes of the runs and collapsed text."""
    lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", *(run[name] for name in RUN_FIELDS)),
    )
    return runs_df.withColumn("strongest", most_repeated_run("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def compute_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_repeats: int, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the start, length and period of every run in the concatenated texts, sorted by start and period."""
    symbols = np.insert(word_ids.astype(np.int64) + 1, offsets[1:], 0)
    symbol_offsets = offsets + np.arange(len(offsets))
    text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(symbol_offsets))
    positions = np.arange(len(symbols))
    sentinel_pos = symbol_offsets[text_idx + 1] - 1
    # For each position, the index in the reversed text at which its preceding words start.
    reversed_pos = symbol_offsets[text_idx] + sentinel_pos - positions
    forward = SuffixTrees.of(symbols, symbol_offsets)
    backward = SuffixTrees.of(
        np.where(positions < sentinel_pos, symbols[reversed_pos - 1], 0), symbol_offsets
    )

    starts = np.tile(positions, 2)
    ends = np.concatenate(
        [_next_smaller_suffix(forward.visits), _next_smaller_suffix(-forward.visits)]
    )
    in_bounds = ends <= sentinel_pos[starts]
    starts, ends = starts[in_bounds], ends[in_bounds]
    periods = ends - starts
    left_extension = backward.common_lengths(reversed_pos[starts], reversed_pos[ends])
    lengths = left_extension + periods + forward.common_lengths(starts, ends)

    run_idx = np.flatnonzero(lengths >= np.maximum(min_repeats * periods, min_words))
    starts = starts[run_idx] - left_extension[run_idx] - text_idx[starts[run_idx]]
    lengths = lengths[run_idx]
    periods = periods[run_idx]
    _, unique_idx = np.unique(starts * len(symbols) + periods, return_index=True)
    return starts[unique_idx], lengths[unique_idx], periods[unique_idx]


def _next_smaller_suffix(ranks: np.ndarray) -> np.ndarray:
    """Return the position of the next smaller suffix for each suffix, which is where its longest Lyndon prefix ends.

    Uses pointer jumping: a suffix skips everything that a greater suffix has already skipped. A few vectorized rounds
    resolve nearly all suffixes, and the rest are resolved sequentially from right to left in worst-case linear time.
    """
    count = len(ranks)
    ranks = np.append(ranks, ranks.min() - 1)
    unresolved = np.arange(count)
    ends = np.arange(1, count + 1)
    for _ in range(_VECTORIZED_JUMP_ROUNDS):
        unresolved = unresolved[ranks[ends[unresolved]] > ranks[unresolved]]
        ends[unresolved] = ends[ends[unresolved]]
    ranks_view = memoryview(ranks)
    ends_view = memoryview(ends)
    for start in unresolved[::-1].tolist():
        rank, end = ranks_view[start], ends_view[start]
        while ranks_view[end] > rank:
            end = ends_view[end]
        ends_view[start] = end
    return ends


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any ``[start, end)`` interval."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )
