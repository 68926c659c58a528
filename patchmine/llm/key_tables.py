"""Count the 64-bit keys extracted from texts and sum lookup table values over the keys of each text.

Both language models are tables with one row per key in the corpus, so they grow with the corpus. Only the most
frequent rows are broadcast. These resolve nearly all occurrences, including every hot key, with a map-side lookup.
Occurrences of the remaining keys are joined with the table.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    raise_error,
)

from patchmine.llm.documents import doc_id, compute_text_metrics, slice_batches
from patchmine.llm.words import find_run_starts
from patchmine.sources.scratch import Scratch

# Returns the keys of a batch of texts, each in [0, 2 ** 62), and the per-text offsets. Every text has at least one key.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_KEYS_PER_SORT = 4_000_000


@dataclass(frozen=True)
class KeyTable:
    """A model stored as a lookup table.

    ``rows`` contains ``key``, its corpus frequency ``seen``, and the numeric columns listed in ``values``.
    ``unit`` is the name of the output column that holds the number of keys per text.
    """

    keys_of: KeyExtractor
    unit: str
    rows: DataFrame
    values: tuple[str, ...]


def count_keys(
    documents: DataFrame, is_training: Column, extract_keys: KeyExtractor
) -> DataFrame:
    """Count each ``key`` across all texts (``seen``) and across those matching ``is_training`` (``trained``)."""

    def aggregate_counts(key_chunks: list[np.ndarray]) -> pa.RecordBatch:
        flagged_keys = np.concatenate(key_chunks)
        flagged_keys.sort()
        starts = find_run_starts(flagged_keys)
        distinct_keys = flagged_keys[starts]
        counts = np.diff(starts, append=len(flagged_keys))
        return pa.record_batch(
            {
                "key": distinct_keys >> 1,
                "seen": counts,
                "trained": counts * (distinct_keys & 1),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in slice_batches(batches):
            keys, offsets = extract_keys(batch["text"])
            buffer.append(
                keys << 1
                | np.repeat(
                    batch["trains"].to_numpy(zero_copy_only=False), np.diff(offsets)
                )
            )
            if sum(map(len, buffer)) >= _KEYS_PER_SORT:
                yield aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    texts = documents.select("text", coalesce(is_training, lit(False)).alias("trains"))
    partial_counts = texts.mapInArrow(
        count_partition, "key long, seen long, trained long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def sum_over_keys(
    documents: DataFrame, *tables: KeyTable, broadcast_keys: int = 1_000_000
) -> DataFrame:
    """Return ``doc_id`` and, for each table, the number of keys in the full text and the sums of their values.

    The tables must have been built from a corpus that includes these documents. At most ``broadcast_keys`` rows of
    each table are broadcast; this limit does not affect the result. Returns one row per input row, regardless of id.
    """
    spark = documents.sparkSession
    frequent_keys = spark.sparkContext.broadcast(
        [_collect_frequent_keys(table, broadcast_keys) for table in tables]
    )
    extractors = [table.keys_of for table in tables]

    def sum_frequent_keys(texts: pa.Array) -> Iterator:
        for extract_keys, (index, columns) in zip(extractors, frequent_keys.value):
            keys, offsets = extract_keys(texts)
            positions = index.get_indexer(keys)
            rare_indices = np.flatnonzero(positions < 0)
            yield np.diff(offsets)
            yield pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), keys[rare_indices]
            )
            yield from (
                np.add.reduceat(column[positions], offsets[:-1]) for column in columns
            )

    fields = []
    for table in tables:
        fields += [
            f"{table.unit} long, rare_{table.unit} array<long>",
            *(f"{name} double" for name in table.values),
        ]
    partial_sums = compute_text_metrics(
        documents.select(doc_id(), "text"), sum_frequent_keys, ", ".join(fields)
    )
    partial_sums = totals = Scratch(spark).stage(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )

    for table in tables:
        rare_keys = partial_sums.select(
            "row", explode(f"rare_{table.unit}").alias("key")
        )
        by_row = rare_keys.join(table.rows, "key", "left").groupBy("row")
        missing_key_error = raise_error(
            "the model was not counted over these documents"
        )
        rare_sums = by_row.agg(
            *(
                F.sum(coalesce(name, missing_key_error)).alias(f"rest_{name}")
                for name in table.values
            )
        )
        total_columns = {
            name: col(name) + coalesce(f"rest_{name}", lit(0)) for name in table.values
        }
        totals = totals.join(rare_sums, "row", "left").withColumns(total_columns)
    return totals.select(
        "doc_id", *(name for table in tables for name in (table.unit, *table.values))
    )


def _collect_frequent_keys(
    table: KeyTable, limit: int
) -> tuple[pd.Index, list[np.ndarray]]:
    """Collect at most ``limit`` of the most frequent keys and their values.

    Each value array ends with a sentinel 0, which is what a lookup miss (index -1) resolves to.
    """
    frequency_band = floor(4 * log2("seen"))
    histogram = (
        table.rows.groupBy(frequency_band.alias("band"))
        .count()
        .toArrow()
        .sort_by([("band", "descending")])
    )
    top_bands = histogram["band"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    rows = (
        table.rows.where(frequency_band.isin(top_bands.tolist()))
        .select("key", *table.values)
        .toArrow()
    )
    return pd.Index(rows["key"].to_numpy()), [
        np.append(rows[name].to_numpy(), 0.0) for name in table.values
    ]
