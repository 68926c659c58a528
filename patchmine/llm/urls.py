"""Allow or block pages by URL, applying explicit rules first and falling back to a trained model.

The model is a logistic regression on hashed character n-grams of the host and path. It has a fixed size and is
broadcast, so classifying pages requires no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from patchmine.llm.documents import ascii_lower, sigmoid, slice_batches
from patchmine.llm.words import chain

NGRAM_LENGTHS = range(3, 6)
HASH_BITS = 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NORMALIZATION_TABLE = str.maketrans("123456789-_/", "0" * 9 + "...")
_SLICE_BYTES = 1 << 17


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def train_url_model(
    examples: DataFrame, max_examples: int = 50_000, l2: float = 0.05, steps: int = 200
) -> np.ndarray:
    """Train on a table of ``url`` and ``blocked`` and return the hashed n-gram weights followed by the bias.

    Rows with nulls are dropped, and at most ``max_examples`` distinct rows are sampled by hash. Training runs ``steps``
    iterations of full-batch AdaGrad. The bias is fixed at the prior log-odds, so a URL unlike any example scores the
    base rate of blocked examples, or 0.5 if there are no examples.
    """
    labelled = examples.select("url", col("blocked").cast("boolean")).dropna()
    deduplicated = labelled.select(
        concat(url_host("url"), url_path("url")).alias("address"), "blocked"
    ).distinct()
    sample = (
        deduplicated.orderBy(xxhash64("address"), "blocked")
        .limit(max_examples)
        .toArrow()
    )
    is_blocked = sample["blocked"].to_numpy()
    rows, buckets, values = _extract_features(sample["address"].to_pylist())
    used_buckets, columns = np.unique(buckets, return_inverse=True)

    weights = np.zeros(len(used_buckets))
    squared_gradient_sum = np.full(len(used_buckets), 1e-2)
    bias = np.log((is_blocked.sum() + 1) / ((~is_blocked).sum() + 1))
    for _ in range(steps):
        errors = (
            sigmoid(
                bias + np.bincount(rows, weights[columns] * values, len(is_blocked))
            )
            - is_blocked
        )
        gradient = (
            np.bincount(columns, errors[rows] * values, len(used_buckets))
            + l2 * weights
        )
        squared_gradient_sum += gradient**2
        weights -= gradient / np.sqrt(squared_gradient_sum)
    model = np.zeros((1 << HASH_BITS) + 1, np.float32)
    model[used_buckets], model[-1] = weights, bias
    return model


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: np.ndarray,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and model ``score``.

    The longest matching rule takes precedence, with ties going to ``block``. If no rule matches, ``rule`` is null and
    the page is blocked when its score exceeds ``threshold``. Produces one row per input row, even for null or duplicate
    ids. A URL that is null or lacks ``://`` has an empty host and path. Other columns are ignored, and empty input
    gives empty output.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(addresses: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": addresses})], _SLICE_BYTES)
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        _score_urls(batch["text"].to_pylist(), broadcast_model.value)
                        for batch in batches
                    ),
                ]
            )
        )

    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    scored = parsed.withColumns(
        {"fitting": _match_rule(rules), "score": score(concat("host", "path"))}
    )
    model_verdict = when(col("score") > threshold, "block").otherwise("allow")
    verdict = coalesce("fitting.verdict", model_verdict).alias("verdict")
    return scored.select("page_id", "host", "path", "fitting.rule", verdict, "score")


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule can allow or block, not {verdict!r}")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        cases.append(
            when(
                is_match,
                struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _score_urls(addresses: list[str], model: np.ndarray) -> np.ndarray:
    rows, buckets, values = _extract_features(addresses)
    return sigmoid(
        model[-1] + np.bincount(rows, model[buckets] * values, len(addresses))
    )


def _extract_features(addresses: list[str]) -> tuple[np.ndarray, ...]:
    """Return the row index, hash bucket and value of each feature.

    Host and path are normalized separately so that a long path cannot outweigh the host. They share weights, so a word
    learned in one also applies to the other. All digits map to ``0`` to avoid memorizing ids, and word separators map
    to ``.``.
    """
    entries = []
    address_parts = [address.lower().partition("/") for address in addresses]
    for part_index in (0, 2):
        texts = [
            f".{parts[part_index].translate(_NORMALIZATION_TABLE)}."
            for parts in address_parts
        ]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(text) for text in texts], int)
        rows = np.repeat(np.arange(len(texts)), lengths)
        hashes = np.ones(len(code_points), np.uint64)
        for n in range(1, NGRAM_LENGTHS.stop):
            last_chars = code_points[n - 1 :]
            hashes = chain(hashes[: len(last_chars)], last_chars)
            if n in NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(rows[: len(last_chars)] == rows[n - 1 :])
                buckets = (hashes[valid_starts] >> (64 - HASH_BITS)).astype(int)
                entries.append(
                    (rows[valid_starts], buckets, lengths[rows[valid_starts]] ** -0.5)
                )
    return tuple(np.concatenate(column) for column in zip(*entries))
