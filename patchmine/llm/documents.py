"""Shared helpers for corpus operators: identifying documents and passing their texts to NumPy in small slices.

A documents table has an integer ``doc_id`` and a ``text`` column. Ids should be unique, but null and duplicate
ids are tolerated because per-document results are joined back on both the id and a hash of the text.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lower,
    octet_length,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchmine.llm.words import counts_to_offsets, find_run_starts

# Small enough that the arrays derived from a slice fit in the CPU cache and task memory stays flat.
SLICE_BYTES = 1 << 20

# Each batch is copied several times off-heap on its way to Python, so Spark's default batch size costs an executor
# hundreds of megabytes that no memory setting accounts for.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` of ``text``. Texts are never split."""
    for batch in batches:
        offsets = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        starts = find_run_starts(offsets[:-1] // target_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. It must return one array per column in ``output_ddl``.

    If the session has no Arrow batch size configured, this sets it to the size of a few slices.
    """
    schema = arrow_schema(output_ddl)
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(list(func(batch)), schema=schema)
        # Otherwise Arrow retains the memory of the task's largest slice for the lifetime of the worker.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, output_ddl)


def compute_text_metrics(
    df: DataFrame, metrics_func: Callable[[pa.Array], Sequence], metrics_ddl: str
) -> DataFrame:
    """Replace ``text`` with the ``metrics_ddl`` columns, which ``metrics_func`` computes per row from an array of texts."""
    passthrough_schema = df.drop("text").schema

    def append_metrics(batch: pa.RecordBatch) -> list:
        return [
            *batch.select(passthrough_schema.names).columns,
            *metrics_func(batch["text"]),
        ]

    passthrough_ddl = [
        f"`{field.name}` {field.dataType.simpleString()}"
        for field in passthrough_schema
    ]
    return map_slices(df, append_metrics, ", ".join([*passthrough_ddl, metrics_ddl]))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``translate`` is slow, so pure ASCII text uses ``lower`` as a fast path."""
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, uppercase, uppercase.lower())
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
