"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision has a tree of contexts of up to ``depth`` preceding bytes,
and each node computes a Krichevsky-Trofimov estimate from its counts. A node's weighted probability is the mean of its
own probability and the product of its children's, which mixes all depths by how well each fits the training texts.

These probabilities depend only on counts, not on order, so the corpus is reduced to n-gram counts (a byte plus its
context). Training aggregates weighted probabilities bottom-up with one shuffle per level, and scoring propagates the
mixture top-down in the same way. Every n-gram, seen in training or not, gets the code length that a sequential coder
would assign after reading all training texts.

Each shuffle partitions by parent context, co-locating the n-grams whose contexts differ only in the oldest byte. Such a
group has at most 256 * 256 n-grams, regardless of corpus size and depth. An n-gram's ``key`` is its bytes as a
little-endian integer, so dropping the lowest byte gives the parent n-gram.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft, shiftright

from patchmine.llm.key_tables import KeyTable, count_keys, sum_over_keys
from patchmine.llm.words import (
    counts_to_offsets,
    sliding_uint64,
    concat_ranges,
    find_run_starts,
    to_utf8_buffer,
)
from patchmine.operators.frames import union_by_name
from patchmine.sources.scratch import Scratch

# An n-gram at the maximum depth has seven bytes, the most that fit in a key.
DEFAULT_DEPTH, MAX_DEPTH = 4, 6

# This byte never occurs in UTF-8, so it serves as both the initial context padding and the end-of-text symbol.
_BOUNDARY_BYTE = b"\xff"

_LOG_GAMMA_OF_HALVES = np.array([math.lgamma(halves / 2) for halves in range(1, 201)])


class GramCounts(NamedTuple):
    """A materialized table of each n-gram's ``key``, total count (``seen``) and training count (``trained``)."""

    rows: DataFrame
    depth: int


@dataclass(frozen=True)
class ContextTree:
    """A trained model. Save it by writing out ``rows``, and load it with ``from_rows``.

    Each row is an n-gram with ``level`` bytes of context, its ``key`` and its training count (``trained``). An n-gram
    passes through eight nodes, and a node's counts are sums over the n-grams that pass through it. The log-probability
    of a node's children is summed the same way, with each non-leaf n-gram storing its contribution in ``log_split``.
    """

    rows: DataFrame
    depth: int

    @classmethod
    def train(cls, ngram_counts: GramCounts) -> Self:
        """Compute the weighted probabilities of every level. With no training n-grams, every byte costs eight bits."""
        scratch = Scratch(ngram_counts.rows.sparkSession)
        schema = "key long, trained long, log_split array<double>"
        leaves = ngram_counts.rows.where("trained > 0").select("key", "trained")
        levels = {
            ngram_counts.depth: leaves.withColumn(
                "log_split", lit(None).cast("array<double>")
            )
        }
        for level in range(ngram_counts.depth, 0, -1):
            aggregate = partial(
                _aggregate_to_parent_level, are_leaves=level == ngram_counts.depth
            )
            levels[level - 1] = scratch.stage(
                _partition_by_parent_context(
                    _with_sort_key(levels[level], level)
                ).mapInArrow(aggregate, schema)
            )
        rows = union_by_name(
            [
                level_df.withColumn("level", lit(level))
                for level, level_df in levels.items()
            ]
        )
        return cls(rows, ngram_counts.depth)

    @classmethod
    def from_rows(cls, rows: DataFrame) -> Self:
        return cls(rows, rows.agg(F.max("level")).first()[0] or 1)

    def price(self, ngram_counts: GramCounts) -> KeyTable:
        """Return the code length in ``bits`` of each counted n-gram. Unseen contexts back off to shorter ones."""
        if ngram_counts.depth != self.depth:
            raise ValueError(
                f"the tree has depth {self.depth}, but the grams were counted with {ngram_counts.depth}"
            )
        queries, parent_mixtures = {
            self.depth: ngram_counts.rows.select("key", "seen")
        }, []
        for level in range(self.depth, 0, -1):
            parent_key = shiftright("key", 8).alias("key")
            queries[level - 1] = (
                queries[level].groupBy(parent_key).agg(F.sum("seen").alias("seen"))
            )

        def partition_level(level: int) -> DataFrame:
            model_df = self.rows.where(col("level") == level).select(
                "key", "trained", "log_split"
            )
            return _partition_by_parent_context(
                _with_sort_key(model_df, level),
                _with_sort_key(queries[level], level),
                *parent_mixtures,
            )

        for level in range(self.depth):
            mixtures = partition_level(level).mapInArrow(
                _propagate_to_child_level,
                "key long, mixed array<double>, share array<double>",
            )
            parent_mixtures = [
                mixtures.withColumn("place", shiftleft(col("key") % 256**level, 16))
            ]
        code_lengths = partition_level(self.depth).mapInArrow(
            _compute_leaf_code_lengths, "key long, seen long, bits double"
        )
        rows = Scratch(code_lengths.sparkSession).stage(code_lengths)
        return KeyTable(
            partial(_extract_ngrams, depth=self.depth), "n_bytes", rows, ("bits",)
        )


def count_ngrams(
    documents: DataFrame, trains: Column | bool = True, depth: int = DEFAULT_DEPTH
) -> GramCounts:
    """Count the n-grams of all documents. Rows where ``trains`` is true also contribute to the training counts.

    Texts are read in full as UTF-8, with ASCII letters lowercased. Null texts are treated as empty, and duplicate rows
    are counted each time.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 1 to {MAX_DEPTH} bytes")
    counts = count_keys(documents, lit(trains), partial(_extract_ngrams, depth=depth))
    return GramCounts(Scratch(documents.sparkSession).stage(counts), depth)


def compute_code_lengths(
    documents: DataFrame, ngram_code_lengths: KeyTable, *other_models: KeyTable
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (including the end symbol), ``bits`` and ``bits_per_byte`` for each full text.

    ``ngram_code_lengths`` must cover the n-grams of these documents. ``other_models`` add their columns in the same
    pass. Each input row produces one output row, regardless of its id. Other columns are ignored, and empty input
    produces empty output.
    """
    code_lengths = sum_over_keys(documents, ngram_code_lengths, *other_models)
    return code_lengths.withColumn("bits_per_byte", col("bits") / col("n_bytes"))


def score_texts(documents: DataFrame, tree: ContextTree) -> DataFrame:
    """Run ``compute_code_lengths`` on any documents, whether or not they were in the tree's training data."""
    return compute_code_lengths(
        documents, tree.price(count_ngrams(documents, trains=False, depth=tree.depth))
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_utf8_buffer(texts)
    padded = (_BOUNDARY_BYTE * depth).join(
        [b"", *(data[start:end] for start, end in zip(offsets, offsets[1:])), b""]
    )
    lengths = np.diff(offsets)
    padding_indices = concat_ranges(
        offsets[1:] + depth * np.arange(len(lengths)) + 1,
        np.full(len(lengths), depth - 1),
    )
    ngrams = sliding_uint64(padded.lower())[:-depth] & np.uint64(256 ** (depth + 1) - 1)
    return np.delete(ngrams, padding_indices).view(np.int64), counts_to_offsets(
        lengths + 1
    )


def _with_sort_key(ngrams: DataFrame, level: int) -> DataFrame:
    """Add the sort key ``place``: the context (latest byte first), then the symbol. It keeps a node's n-grams adjacent."""
    return ngrams.withColumn(
        "place", shiftleft(col("key") % 256**level, 8) + shiftright("key", 8 * level)
    )


def _partition_by_parent_context(*dfs: DataFrame) -> DataFrame:
    return (
        union_by_name(dfs)
        .repartition(shiftright("place", 16))
        .sortWithinPartitions("place")
    )


def _rebatch_by_parent_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``place`` so that rows with the same parent context are never split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        parent_contexts = batch["place"].to_numpy() >> 16
        last_group_start = int(np.searchsorted(parent_contexts, parent_contexts[-1]))
        if last_group_start or (
            buffered and buffered[0]["place"][0].as_py() >> 16 != parent_contexts[0]
        ):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered)


class _PathEstimates(NamedTuple):
    """Per n-gram and bit: the node's probability ``estimate`` for that bit, and its mixture weight (``trust``).

    A node's ``log_weighted`` probability is stored at its first n-gram and is zero at the others.
    """

    estimate: np.ndarray
    trust: np.ndarray
    log_weighted: np.ndarray


def _compute_node_weights(ngrams: pa.Table, are_leaves: bool) -> _PathEstimates:
    """Weight each node against its children, given all n-grams of its context. Leaves have no children and get weight 1."""
    sort_keys = ngrams["place"].to_numpy()
    train_counts = ngrams["trained"].fill_null(0).to_numpy()
    log_split = _lists_to_matrix(ngrams["log_split"])
    paths = _PathEstimates(
        np.empty_like(log_split), np.ones_like(log_split), np.zeros_like(log_split)
    )
    for bit in range(8):
        node_starts = find_run_starts(sort_keys >> (8 - bit))
        is_one = (sort_keys >> (7 - bit)) & 1
        node_ids = np.repeat(
            np.arange(len(node_starts)), np.diff(node_starts, append=len(sort_keys))
        )
        ones = np.add.reduceat(train_counts * is_one, node_starts)
        total = np.add.reduceat(train_counts, node_starts)
        paths.estimate[:, bit] = (
            np.where(is_one, ones[node_ids], (total - ones)[node_ids]) + 0.5
        ) / (total[node_ids] + 1)
        log_kt = (
            _log_gamma(ones + 0.5)
            + _log_gamma(total - ones + 0.5)
            - _log_gamma(total + 1.0)
            - math.log(math.pi)
        )
        if are_leaves:
            paths.log_weighted[node_starts, bit] = log_kt
        else:
            log_sum = np.logaddexp(
                log_kt, np.add.reduceat(log_split[:, bit], node_starts)
            )
            paths.trust[:, bit] = np.exp(log_kt - log_sum)[node_ids]
            paths.log_weighted[node_starts, bit] = log_sum - math.log(2)
    return paths


def _aggregate_to_parent_level(
    batches: Iterator[pa.RecordBatch], are_leaves: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the parent level's rows by summing counts and weighted log-probabilities per parent n-gram."""
    for ngrams in _rebatch_by_parent_context(batches):
        parent_keys, parent_indices = np.unique(
            ngrams["key"].to_numpy() >> 8, return_inverse=True
        )
        train_counts = np.bincount(parent_indices, ngrams["trained"].to_numpy()).astype(
            np.int64
        )
        log_split = np.column_stack(
            [
                np.bincount(parent_indices, log_probs)
                for log_probs in _compute_node_weights(
                    ngrams, are_leaves
                ).log_weighted.T
            ]
        )
        yield pa.record_batch(
            {
                "key": parent_keys,
                "trained": train_counts,
                "log_split": _matrix_to_lists(log_split),
            }
        )


def _mix_probabilities(
    batches: Iterator[pa.RecordBatch], are_leaves: bool
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield a level's query n-grams with, per bit, the mixture probability so far and the weight left for deeper levels.

    Each parent context's rows include its model n-grams, its query n-grams and the parent level's mixtures, if any.
    """
    for rows in _rebatch_by_parent_context(batches):
        ngrams = rows.filter(
            pc.or_(rows["trained"].is_valid(), rows["seen"].is_valid())
        )
        is_query = ngrams["seen"].is_valid().to_numpy()
        queries = ngrams.select(["key", "seen"]).filter(is_query)
        mixture = 0.0
        remaining_weight = 1.0
        if "mixed" in rows.column_names:
            parents = rows.filter(rows["mixed"].is_valid())
            parent_indices = pd.Index(parents["key"].to_numpy()).get_indexer(
                queries["key"].to_numpy() >> 8
            )
            mixture = _lists_to_matrix(parents["mixed"])[parent_indices]
            remaining_weight = _lists_to_matrix(parents["share"])[parent_indices]
        estimate, weight, _ = (
            values[is_query] for values in _compute_node_weights(ngrams, are_leaves)
        )
        yield queries, mixture + remaining_weight * weight * estimate, remaining_weight * (
            1 - weight
        )


def _propagate_to_child_level(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for ngrams, mixture, remaining_weight in _mix_probabilities(
        batches, are_leaves=False
    ):
        yield from pa.table(
            {
                "key": ngrams["key"],
                "mixed": _matrix_to_lists(mixture),
                "share": _matrix_to_lists(remaining_weight),
            }
        ).to_batches()


def _compute_leaf_code_lengths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for ngrams, mixture, _ in _mix_probabilities(batches, are_leaves=True):
        yield from ngrams.append_column(
            "bits", pa.array(-np.log2(mixture).sum(axis=1))
        ).to_batches()


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5, using a lookup table where Stirling's series is inaccurate."""
    series = (values - 0.5) * np.log(values) - values + math.log(2 * math.pi) / 2
    series += (1 / 12 - 1 / (360 * values * values)) / values
    return np.where(
        values <= 100,
        _LOG_GAMMA_OF_HALVES[np.minimum(2 * values, 200).astype(int) - 1],
        series,
    )


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert eight-element lists to matrix rows, filling null lists with zeros."""
    matrix = np.zeros((len(lists), 8))
    matrix[lists.is_valid().to_numpy()] = (
        pc.list_flatten(lists).to_numpy().reshape(-1, 8)
    )
    return matrix


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(8 * np.arange(len(matrix) + 1), matrix.ravel())
