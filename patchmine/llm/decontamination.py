"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is represented as a set of positional shingles. A document span that contains enough of
them must contain at least one of the rarest few, called the window's prefix. If all shingles are required, the prefix
is just the rarest one. Shingle frequencies are therefore counted over the whole corpus, only prefixes are joined with
the documents, and candidates that pass the length and position filters are verified word by word. (Chaudhuri, Ganti and
Kaushik, ICDE 2006; Xiao et al., WWW 2008.)

Neither side is collected to the driver. Tasks discard shingles that cannot match using a fixed-size bitmap filter,
which has more false positives for a very large benchmark but never false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from patchmine.llm.documents import doc_id, map_slices, text_hash
from patchmine.llm.joins import broadcast_if_small, skew_aware_join, join_verdicts
from patchmine.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    counts_to_offsets,
    tokenize_words,
    concat_ranges,
)
from patchmine.sources.scratch import Scratch

# The bitmap uses about 256 bits per shingle, capped at 2 ** 29 bits (64 MB).
_SPARE_BITS, _MAX_BITS = 8, 29


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    containment_percent: int = 100,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, matched ``spans``, their word count ``n_hit``, and ``items``.

    Words are runs of letters and digits, with ASCII letters lowercased. Every ``window_words`` consecutive words of a
    benchmark text form a window; a shorter text forms a single window. A window matches a document span of the same
    length if the span has at least ``containment_percent`` of its shingles at the same positions. At 100 this is an
    exact word-for-word match, regardless of ``shingle_words``. Spans are zero-based, half-open word ranges from
    ``start`` to ``end``. ``items`` lists the distinct ``item_id`` values with a matching window, sorted as strings.

    Null texts have no words. An item with a null id can match but is not listed in ``items``. Each row of ``documents``
    produces one output row, regardless of its id. Other columns are ignored.
    """
    if min(window_words, shingle_words) < 1 or not 0 < containment_percent <= 100:
        raise ValueError(
            "windows and shingles need a word, and containment is a percentage above 0"
        )
    scratch = Scratch(documents.sparkSession)
    item_windows = scratch.stage(_build_windows(benchmark, window_words, shingle_words))
    shingle_count = size("shingles")
    windows = item_windows.select("words", "shingles").distinct()
    windows_with_threshold = windows.withColumns(
        {
            "size": shingle_count,
            "needed": ceil(shingle_count * containment_percent / 100),
        }
    )
    tokens = windows_with_threshold.select(
        "words", "size", "needed", posexplode("shingles").alias("offset", "shingle")
    )
    tokens = tokens.withColumn("width", size("words") - col("size") + 1)

    tokens, shingle_filter = _stage_with_filter(scratch, tokens)
    prefixes, shingle_filter = _stage_with_filter(
        scratch,
        _select_prefix_tokens(
            tokens, scratch.stage(_count_shingle_frequencies(documents, shingle_filter))
        ),
    )
    probe_results = scratch.stage(
        _find_shingle_matches(documents, shingle_filter, reach=window_words - 1)
    )
    occurrences = probe_results.filter(col("position") >= 0)
    candidates = skew_aware_join(
        occurrences,
        prefixes,
        shingle_filter.rows * window_words,
        "shingle",
        "frequency",
    )
    matches = scratch.stage(_verified(candidates, reach=window_words - 1))

    matched_windows = (
        matches.select("row", "words").distinct().join(item_windows, "words")
    )
    matched_items = matched_windows.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    results = (
        probe_results.filter(col("position") < 0)
        .join(_merge_spans(matches), "row", "left")
        .join(matched_items, "row", "left")
    )
    defaults = {"spans": array(), "n_hit": lit(0), "items": array()}
    filled_cols = [
        coalesce(name, default).alias(name) for name, default in defaults.items()
    ]
    return results.select("doc_id", "text_hash", "n_words", *filled_cols)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, unchanged."""
    contaminated = find_contamination(documents, benchmark, **options).filter(
        col("n_hit") > 0
    )
    keys_and_count = Scratch(documents.sparkSession).stage_and_count(
        contaminated.select("doc_id", "text_hash")
    )
    return join_verdicts(documents, broadcast_if_small(*keys_and_count), "left_anti")


class _ShingleFilter:
    """A broadcast bitmap filter over the shingles in a table of ``rows`` rows, with a low false positive rate."""

    def __init__(self, table: DataFrame, rows: int, widths: list[int]):
        self.rows, self._widths = rows, widths
        index_bits = min(rows.bit_length() + _SPARE_BITS, _MAX_BITS)
        self._shift = 64 - index_bits
        slots = table.select(
            shiftrightunsigned("shingle", self._shift).cast("int").alias("slot")
        )
        bitmasks = (
            slots.groupBy(shiftright("slot", 6))
            .agg(expr("bit_or(shiftleft(1L, slot & 63))"))
            .toArrow()
        )
        bitmap = np.zeros(1 << (index_bits - 6), np.int64)
        bitmap[bitmasks.column(0).to_numpy()] = bitmasks.column(1).to_numpy()
        self._bitmap = table.sparkSession.sparkContext.broadcast(bitmap)

    def passing(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Return the starting word indices and hashes of the shingles that pass the filter."""
        hashes = words.hashes()
        matches = [(np.zeros(0, int), np.zeros(0, int))]
        for width in self._widths:
            shingle_starts, shingles = words.shingles(hashes, width)
            slots = (shingles >> self._shift).view(np.int64)
            match_indices = np.flatnonzero(
                (self._bitmap.value[slots >> 6] >> (slots & 63)) & 1
            )
            matches.append(
                (shingle_starts[match_indices], shingles[match_indices].view(np.int64))
            )
        return map(np.concatenate, zip(*matches))


def _stage_with_filter(
    scratch: Scratch, tokens: DataFrame
) -> tuple[DataFrame, _ShingleFilter]:
    staged, metrics = scratch.stage_and_measure(
        tokens, rows=count("*"), widths=collect_set("width")
    )
    return staged, _ShingleFilter(staged, metrics["rows"], list(metrics["widths"]))


def _gather_lists(values: pa.Array, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts), values.take(concat_ranges(starts, counts))
    )


def _build_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each window's ``item_id``, ``words`` and hashed ``shingles``. Shingle width is capped at the window length."""

    def extract_windows(items: pa.RecordBatch) -> list[pa.Array]:
        words = tokenize_words(items["text"], ALPHANUMERIC)
        hashes = words.hashes()
        shingles_by_width = np.zeros((shingle_words + 1, len(hashes)), np.uint64)
        for width in range(1, shingle_words + 1):
            shingle_starts, shingles = words.shingles(hashes, width)
            shingles_by_width[width, shingle_starts] = shingles
        window_starts = concat_ranges(
            words.borders[:-1],
            np.minimum(np.maximum(words.counts - window_words + 1, 1), words.counts),
        )
        item_indices = words.owners[window_starts]
        lengths = np.minimum(words.counts[item_indices], window_words)
        widths = np.minimum(lengths, shingle_words)
        all_shingles = pa.array(shingles_by_width.ravel().view(np.int64))
        shingles = _gather_lists(
            all_shingles, widths * len(hashes) + window_starts, lengths - widths + 1
        )
        return [
            items["item_id"].take(item_indices),
            _gather_lists(words.strings(), window_starts, lengths),
            shingles,
        ]

    items = benchmark.select(col("item_id").cast("string"), "text")
    return map_slices(
        items,
        extract_windows,
        "item_id string, words array<string>, shingles array<long>",
    )


def _count_shingle_frequencies(
    documents: DataFrame, shingle_filter: _ShingleFilter
) -> DataFrame:
    """Return the corpus-wide ``frequency`` of each ``shingle`` in the documents that passes the filter."""

    def count_shingles(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, shingles = shingle_filter.passing(tokenize_words(rows["text"], ALPHANUMERIC))
        return np.unique(shingles, return_counts=True)

    partial_counts = map_slices(
        documents.select("text"), count_shingles, "shingle long, frequency long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_tokens(tokens: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's ``size - needed + 1`` rarest tokens, then drop those that occur in no document."""
    frequency_window = Window.partitionBy("words").orderBy(
        col("frequency").asc_nulls_first(), "shingle", "offset"
    )
    ranked = tokens.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(frequency_window)
    )
    in_prefix = col("rank") <= col("size") - col("needed") + 1
    return ranked.filter(in_prefix & col("frequency").isNotNull()).drop("rank")


def _find_shingle_matches(
    documents: DataFrame, shingle_filter: _ShingleFilter, reach: int
) -> DataFrame:
    """Return each ``shingle`` that passes the filter, its ``position``, and ``reach`` words of ``context`` on each side.

    Each document also gets a sentinel row at position -1. ``row`` is a surrogate key that is unique per document even
    when ids are not.
    """

    def probe(rows: pa.RecordBatch) -> list:
        words = tokenize_words(rows["text"], ALPHANUMERIC)
        shingle_starts, shingles = shingle_filter.passing(words)
        doc_indices = words.owners[shingle_starts]
        zeros = np.zeros(len(rows), int)
        context_starts = np.maximum(shingle_starts - reach, words.borders[doc_indices])
        context_lengths = (
            np.minimum(shingle_starts + reach + 1, words.borders[doc_indices + 1])
            - context_starts
        )
        contexts = _gather_lists(
            words.strings(),
            np.append(zeros, context_starts),
            np.append(zeros, context_lengths),
        )
        positions = np.append(zeros - 1, shingle_starts - words.borders[doc_indices])
        doc_indices = np.append(np.arange(len(rows)), doc_indices)
        id_columns = rows.drop_columns("text").take(doc_indices).columns
        return [
            *id_columns,
            words.counts[doc_indices],
            positions,
            np.append(zeros, shingles),
            contexts,
        ]

    keyed_documents = documents.select(
        monotonically_increasing_id().alias("row"), doc_id(), text_hash(), "text"
    )
    schema = "row long, doc_id long, text_hash long, n_words long, position long, shingle long, context array<string>"
    return map_slices(keyed_documents, probe, schema)


def _verified(candidates: DataFrame, reach: int) -> DataFrame:
    """Verify candidates word by word and return the ``row``, ``start``, ``end`` and window ``words`` of each match."""
    length = size("words")
    start = col("position") - col("offset")
    in_bounds = candidates.filter(
        (length <= col("n_words")) & start.between(0, col("n_words") - length)
    )
    context_offset = (least("position", lit(reach)) - col("offset")).cast("int")
    matching_positions = F.filter(
        sequence(lit(1), "size"),
        lambda pos: F.slice("context", context_offset + pos, "width")
        == F.slice("words", pos, "width"),
    )
    matches = in_bounds.filter(
        when(start >= 0, size(matching_positions) >= col("needed"))
    )
    return matches.select(
        "row", start.alias("start"), (start + length).alias("end"), "words"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into ``spans`` for each ``row``, and count the words they cover."""
    span_window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_id = matches.withColumn("opens", col("start") > prev_max_end).withColumn(
        "span", count_if("opens").over(span_window)
    )
    merged = with_span_id.groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("row").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_hit"),
    )
