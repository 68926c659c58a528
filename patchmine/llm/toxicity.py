"""A sparse toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimizer follows McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013). It uses per-feature
learning rates, and L1 regularization keeps nearly all weights at exactly zero.

Spark counts features across all examples and encodes each example as a short list of discriminative features. Training
is sequential and visits those lists in a fixed order, so the model does not depend on partitioning.

A single word among thousands can make a long page toxic. Features therefore keep 63 bits of their hash, since with only
millions of hash buckets every long text would collide with some toxic term. Each feature is a presence indicator scaled
by its shrunk log-count ratio between the classes (based on Wang and Manning, "Baselines and bigrams", ACL 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, octet_length, xxhash64

from patchmine.llm.documents import (
    doc_id,
    compute_text_metrics,
    sigmoid,
    slice_batches,
    text_hash,
)
from patchmine.llm.joins import broadcast_if_small
from patchmine.llm.words import (
    ALPHANUMERIC,
    chain,
    sliding_uint64,
    tokenize_words,
    mix64,
    find_run_starts,
    sorted_distinct,
)
from patchmine.sources.scratch import Scratch

# (words per feature, stride) for unigrams, bigrams and skip-bigrams.
NGRAM_SPECS = ((1, 1), (2, 1), (2, 2))

# Longer words also emit a prefix of this many bytes as a stem, so that inflections of a term share a feature.
STEM_BYTES = 5

# Hashed features are non-negative, so this id cannot collide with them.
_BIAS_FEATURE = -1


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate ``alpha``, smoothing ``beta``, per-pass L1/L2 penalties and number of passes.

    ``dropout`` is the fraction of an example's features masked in each pass. Toxic terms tend to co-occur, so without
    dropout they would share the weight and none would be enough to flag a text on its own.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    passes: int = 20
    dropout: float = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: the hashed features with non-zero weight, their weights, and the bias in log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "ToxicityModel":
        """Load a model from the output of ``learn_weights``. An empty table gives a model that always scores 0.5."""
        table = weights_df.toArrow().sort_by("feature")
        features = table["feature"].to_numpy()
        weights = table["weight"].to_numpy()
        is_feature = features != _BIAS_FEATURE
        return cls(
            features[is_feature], weights[is_feature], float(weights[~is_feature].sum())
        )


def learn_weights(
    documents: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    max_per_class: int = 20_000,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``) and return the model as a table of ``feature`` and ``weight``.

    At most ``max_per_class`` labelled documents per class are sampled by a hash of their id, which bounds both the data
    collected to the driver and the model size. Documents are not truncated. Each task counts the features of about
    ``shard_bytes`` of text; this setting does not affect the result.

    Rows with a null label or id are dropped. Duplicate ids or texts are merged into one example, which is toxic if any
    of its labels is. Returns an empty table if there are no examples.
    """
    spark = documents.sparkSession
    valid_labels = labels.select(doc_id(), col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic_sample, harmless_sample = (
        valid_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (True, False)
    )
    sampled_labels = broadcast_if_small(
        toxic_sample.union(harmless_sample), 2 * max_per_class
    )
    texts = documents.select(doc_id(), coalesce("text", lit("")).alias("text"))
    labelled = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with Scratch(spark) as scratch:
        class_counts = {"toxic": count_if("toxic"), "harmless": count_if(~col("toxic"))}
        examples, stats = scratch.stage_and_measure(
            labelled, bytes=F.sum(octet_length("text")), **class_counts
        )
        if stats["bytes"] is None:
            return spark.range(0).selectExpr("id AS feature", "0D AS weight")
        num_shards = math.ceil((stats["bytes"] + 1) / shard_bytes)
        features, values = _select_informative_features(
            examples, num_shards, stats["toxic"], stats["harmless"]
        )
        encoded, is_toxic = _encode_examples(examples, features)

    values = np.append(values, 1)
    weights = values * train_ftrl(
        [np.append(indices, len(features)) for indices in encoded],
        values,
        is_toxic,
        config,
    )
    mask = np.append(weights[:-1] != 0, True)
    return spark.createDataFrame(
        pa.table(
            {
                "feature": np.append(features, _BIAS_FEATURE)[mask],
                "weight": weights[mask],
            }
        )
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1, computed independently from each document's full text.

    Produces one row per input row, even for null or duplicate ids. Null text is scored as an empty string.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (pd.Index(model.features), model.weights, model.bias)
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, weights, bias = broadcast_model.value
        rows, columns = _distinct_text_feature_pairs(texts, features)
        return [sigmoid(bias + np.bincount(rows, weights[columns], len(texts)))]

    return compute_text_metrics(
        documents.select(doc_id(), "text"), score_batch, "score double"
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every stem, n-gram and skip-gram."""
    words = tokenize_words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    has_stem = words.ends - words.starts > STEM_BYTES
    stems = sliding_uint64(words.data)[words.starts[has_stem]] & np.uint64(
        256**STEM_BYTES - 1
    )
    rows = [words.owners[has_stem]]
    features = [mix64(stems) >> 1]
    for width, stride in NGRAM_SPECS:
        starts, ngrams = words.shingles(hashes, width, stride)
        rows.append(words.owners[starts])
        features.append(chain(ngrams, stride) >> 1)
    return np.concatenate(rows), np.concatenate(features).view(np.int64)


def _distinct_text_feature_pairs(
    texts: pa.Array, features: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs for the ``features`` present in each text."""
    rows, ngrams = _hash_ngrams(texts)
    columns = features.get_indexer(ngrams)
    found = columns >= 0
    num_columns = max(len(features), 1)
    return np.divmod(
        sorted_distinct(rows[found] * num_columns + columns[found]), num_columns
    )


def _select_informative_features(
    examples: DataFrame, num_shards: int, n_toxic: int, n_harmless: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features with a non-zero ``_shrunk_log_ratio`` across all examples, and their ratios.

    Features are hash-partitioned into shards and shuffled as arrays, with the example's label packed into the lowest
    bit. Most features occur in only one example, which is too little evidence, so those are skipped.
    """

    def shard_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, ngrams = _hash_ngrams(batch["text"])
            is_first = (
                ~pd.Series(chain(ngrams.view(np.uint64), rows)).duplicated().to_numpy()
            )
            packed = np.sort(
                ngrams[is_first] << 1
                | batch["toxic"].to_numpy(zero_copy_only=False)[rows[is_first]]
            )
            shard_ids = (packed >> 32) * num_shards >> 32
            starts = find_run_starts(shard_ids)
            yield pa.record_batch(
                {"shard": shard_ids[starts], "marked": _to_list_array(packed, starts)}
            )

    def compute_log_ratios(shard: pa.Table) -> pa.Table:
        packed = np.sort(shard["marked"].combine_chunks().flatten().to_numpy()).view(
            np.uint64
        )
        starts = find_run_starts(packed >> 1)
        counts = np.diff(starts, append=len(packed))
        toxic_counts = np.add.reduceat(packed & 1, starts).astype(np.int64)
        is_repeated = counts > 1
        values = _shrunk_log_ratio(
            toxic_counts[is_repeated],
            (counts - toxic_counts)[is_repeated],
            n_toxic,
            n_harmless,
        )
        return pa.table(
            {
                "feature": (packed[starts[is_repeated]] >> 1).view(np.int64),
                "value": values,
            }
        ).filter(values != 0)

    by_shard = examples.mapInArrow(
        shard_features, "shard long, marked array<long>"
    ).groupBy("shard")
    selected = (
        by_shard.applyInArrow(compute_log_ratios, "feature long, value double")
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["value"].to_numpy()


def _encode_examples(
    examples: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's indices into ``features`` and its label, ordered by text hash."""
    broadcast_features = examples.sparkSession.sparkContext.broadcast(
        pd.Index(features)
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        rows, columns = _distinct_text_feature_pairs(texts, broadcast_features.value)
        return [_to_list_array(columns, np.searchsorted(rows, np.arange(len(texts))))]

    encoded = compute_text_metrics(
        examples.select(text_hash(), "toxic", "text"),
        encode_batch,
        "places array<long>",
    )
    ordered = encoded.toArrow().sort_by("text_hash")
    return ordered["places"].to_numpy(), ordered["toxic"].to_numpy()


def _to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(starts, len(values)), values)


def _shrunk_log_ratio(
    toxic_counts: np.ndarray, harmless_counts: np.ndarray, n_toxic: int, n_harmless: int
) -> np.ndarray:
    """Return the log-ratio of each feature's frequency in the two classes, shrunk towards 0 by two standard errors."""
    toxic_prior = (n_toxic + 1) / (n_toxic + n_harmless + 2)
    log_ratio = np.log(
        (toxic_counts / toxic_prior + 1) / (harmless_counts / (1 - toxic_prior) + 1)
    )
    std_error = np.sqrt(1 / (toxic_counts + 1) + 1 / (harmless_counts + 1))
    return np.sign(log_ratio) * np.maximum(np.abs(log_ratio) - 2 * std_error, 0)


def train_ftrl(
    examples: list[np.ndarray],
    values: np.ndarray,
    labels: np.ndarray,
    config: FtrlConfig,
) -> np.ndarray:
    """Fit weights to examples given as arrays of feature indices, where feature ``j`` has the value ``values[j]``.

    The last feature is the bias, and class weights are balanced. ``z`` and ``n`` are the accumulators from the paper.
    The penalties scale with the number of passes so far, to keep pace with the accumulated gradients.
    """
    z = np.zeros(len(values))
    n = np.zeros(len(values))
    is_feature = np.arange(len(values)) < len(values) - 1
    rng = np.random.default_rng(0)
    dropout = config.dropout * is_feature
    l1 = config.l1 * is_feature
    class_weights = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))

    def compute_weights(indices: np.ndarray | slice, epoch: int) -> np.ndarray:
        thresholded = np.maximum(np.abs(z[indices]) - l1[indices] * epoch, 0)
        denominator = (
            config.beta + np.sqrt(n[indices])
        ) / config.alpha + config.l2 * epoch
        return -np.sign(z[indices]) * thresholded / denominator

    for epoch in range(1, config.passes + 1):
        for example, label in zip(examples, labels):
            active = example[rng.random(len(example)) >= dropout[example]]
            weights = compute_weights(active, epoch)
            old_n = n[active]
            gradient = (
                class_weights[int(label)]
                * (sigmoid(weights @ values[active]) - label)
                * values[active]
            )
            n[active] = new_n = old_n + gradient**2
            z[active] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
            )
    return compute_weights(slice(None), config.passes)
