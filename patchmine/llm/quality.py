"""Quality rules whose thresholds adapt to each language and source.

Typical word lengths and symbol rates differ between German and English, and between a forum and a code host. Each
signal is therefore summarised in a quantile sketch per language and source, and a document fails a rule when it lies
far outside the quartiles of its group. Unlike a fixed percentile cutoff, this leaves a clean source intact.

Most texts contain no symbols or digits, so the quartiles and interquartile range (IQR) are computed over positive
values only. Every margin is thus a multiple of a sketched IQR rather than a hand-tuned constant.

The sketch counts values in logarithmic buckets (Masson, Rim and Lee, "DDSketch", VLDB 2019). Sketches merge by
adding counts, so a skewed source is aggregated map-side and the result does not depend on partitioning.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    create_map,
    explode,
    expm1,
    expr,
    least,
    lit,
    log1p,
    map_from_entries,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from patchmine.llm.documents import doc_id, compute_text_metrics, text_hash
from patchmine.llm.joins import broadcast_if_small, skew_aware_join, join_verdicts
from patchmine.llm.words import NON_SPACE, TokenizedTexts, chain, tokenize_words
from patchmine.sources.scratch import Scratch

# Character classes counted in each text.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NON_NEWLINE_MASK = bytes(byte != ord("\n") for byte in range(256))
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

# Buckets are 2% wide. Bucket 0 holds only zero, and values below the resolution share the next few buckets.
_BUCKET_WIDTH, _RESOLUTION = 0.02, 1e-4


@dataclass(frozen=True)
class Rule:
    """An outlier check on ``signal``, a SQL expression over ``COUNT_COLUMNS``.

    Unusually high values fail, as do unusually low ones if ``two_sided`` is set. If the signal is a rate of
    ``occurrences``, it must still exceed the threshold after subtracting two standard errors of that count. This keeps
    the first few symbols in a text from making it an outlier, however rare they are.
    """

    name: str
    signal: str
    two_sided: bool = False
    occurrences: str | None = None

    @classmethod
    def of_rate(cls, name: str, occurrences: str, per: str) -> "Rule":
        return cls(name, f"try_divide({occurrences}, {per})", occurrences=occurrences)


RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", two_sided=True),
    Rule.of_rate("symbols", "n_symbols", per="word_chars"),
    Rule.of_rate("punctuation", "n_punctuation", per="word_chars"),
    Rule.of_rate("capitals", "n_capitals", per="word_chars"),
    Rule.of_rate("digits", "n_digits", per="word_chars"),
    Rule.of_rate("repeated_lines", "n_dup_lines", per="n_lines"),
    Rule.of_rate("repeated_words", "n_repeat_words", per="n_words"),
)


def measure_quality(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``source`` and the ``COUNT_COLUMNS`` of each full text (0 if null).

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_repeat_words`` counts the
    words covered by any repeated trigram. ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those
    that duplicate an earlier line.
    """
    projected = documents.select(doc_id(), text_hash(), "lang", "source", "text")
    return compute_text_metrics(
        projected,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )


def sketch_signals(counts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule``, as rows of ``bucket`` and ``documents`` count.

    Sketches from separate batches can be merged with a union.
    """
    signals = create_map(
        *(part for rule in rules for part in (lit(rule.name), expr(rule.signal)))
    )
    values = counts.select(
        "lang", "source", explode(signals).alias("rule", "value")
    ).dropna(subset="value")
    bucket = ceil(log1p(col("value") / _RESOLUTION) / _BUCKET_WIDTH).alias("bucket")
    return values.groupBy("lang", "source", "rule", bucket).agg(
        count("*").alias("documents")
    )


def adaptive_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: float = 3.0,
    prior_documents: float = 30,
    rare_share: float = 0.05,
) -> DataFrame:
    """Compute ``low`` and ``high`` per ``lang``, ``source`` and ``rule``: the quartiles extended by ``reach`` IQRs.

    If fewer than ``rare_share`` of the documents have a nonzero signal, they are not representative of the group, and
    ``high`` is scaled down in proportion to their share.

    Source statistics are shrunk towards those of the language, which are in turn shrunk towards those of the corpus.
    A group's own weight grows smoothly with its document count and is 0.5 at ``prior_documents``. A null language or
    source forms a group like any other.
    """
    sketches = sketches.withColumn("language", struct("lang"))
    source_stats = _summarize_sketches(sketches, "own", "language", "source", "rule")
    language_stats = _summarize_sketches(sketches, "by_language", "language", "rule")
    corpus_stats = broadcast(_summarize_sketches(sketches, "overall", "rule"))
    stats = source_stats.join(language_stats, ["language", "rule"]).join(
        corpus_stats, "rule"
    )

    def smooth(stat_field: str, count_field: str) -> Column:
        value = col("overall")[stat_field]
        for level in map(col, ["by_language", "own"]):
            weight = level[count_field] ** 2 / (
                level[count_field] ** 2 + prior_documents**2
            )
            value = weight * level[stat_field] + (1 - weight) * value
        return value

    quartiles = {
        "lower": smooth("lower", "showing"),
        "upper": smooth("upper", "showing"),
    }
    stats = stats.withColumns({**quartiles, "share": smooth("share", "documents")})
    margin = reach * (col("upper") - col("lower"))
    low = when(
        col("rule").isin([rule.name for rule in rules if rule.two_sided]),
        col("lower") - margin,
    )
    high = (col("upper") + margin) * least(col("share") / rare_share, lit(1))
    return stats.select(
        "language.lang", "source", "rule", low.alias("low"), high.alias("high")
    )


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    **threshold_options,
) -> DataFrame:
    """Return the ``measure_quality`` columns plus ``base_failed``, the names of the ``failed_rules``, and ``kept``.

    In any group, a text fails the base check if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are repeats, so null and empty texts fail. A text is kept if it passes every check,
    and a signal equal to a threshold passes. Every input row contributes to the statistics and produces one output row,
    regardless of id. Other columns are ignored, and empty input produces no rows.
    """
    scratch = Scratch(documents.sparkSession)
    counts = scratch.stage(measure_quality(documents))
    thresholds = adaptive_thresholds(
        scratch.stage(sketch_signals(counts, rules)), rules, **threshold_options
    )
    group_key = struct("lang", "source").alias("kind")
    limits_by_rule = map_from_entries(
        collect_list(struct("rule", struct("low", "high")))
    )
    limits = thresholds.groupBy(group_key).agg(limits_by_rule.alias("limits"))
    limits, num_groups = scratch.stage_and_count(
        counts.groupBy(group_key).count().join(limits, "kind", "left")
    )
    joined = skew_aware_join(
        counts.select("*", group_key), limits, num_groups * len(rules), "kind", "count"
    )

    def name_if_failed(rule: Rule) -> Column:
        signal = expr(rule.signal)
        bounds = col("limits")[rule.name]
        error_margin = (
            try_divide(2 * signal, sqrt(rule.occurrences)) if rule.occurrences else 0
        )
        return when(
            (signal < bounds["low"]) | (signal - error_margin > bounds["high"]),
            rule.name,
        )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    failed_rules = array_compact(array(*map(name_if_failed, rules)))
    evaluated = joined.select(
        *counts.columns,
        base_failed.alias("base_failed"),
        failed_rules.alias("failed_rules"),
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Rows sharing an id and text are all dropped if any fails."""
    rejected = (
        evaluate_quality(documents, **options)
        .where(~col("kept"))
        .select("doc_id", "text_hash")
    )
    rejected_and_count = Scratch(documents.sparkSession).stage_and_count(rejected)
    return join_verdicts(
        documents, broadcast_if_small(*rejected_and_count), "left_anti"
    )


def _summarize_sketches(
    sketches: DataFrame, output_col: str, *group_cols: str
) -> DataFrame:
    """Merge each group's sketches into its ``documents`` count, nonzero count (``showing``) and nonzero ``share``.

    ``lower`` and ``upper`` are the outer edges of the buckets holding the quartiles of the nonzero values, or 0 if
    there are none.
    """
    merged = sketches.groupBy(*group_cols, "bucket").agg(
        F.sum("documents").alias("documents")
    )
    nonzero_count = F.sum(when(col("bucket") > 0, col("documents")).otherwise(0))
    window = Window.partitionBy(*group_cols)
    ranked = merged.withColumn(
        "rank",
        try_divide(
            nonzero_count.over(window.orderBy("bucket")), nonzero_count.over(window)
        ),
    )

    def bucket_edge(quantile: float, offset: int) -> Column:
        bucket = F.min(when(col("rank") >= quantile, col("bucket") + offset))
        return zeroifnull(expm1(bucket * _BUCKET_WIDTH) * _RESOLUTION)

    summary = struct(
        F.sum("documents").alias("documents"),
        nonzero_count.alias("showing"),
        (nonzero_count / F.sum("documents")).alias("share"),
        bucket_edge(0.25, -1).alias("lower"),
        bucket_edge(0.75, 0).alias("upper"),
    )
    return ranked.groupBy(*group_cols).agg(summary.alias(output_col))


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    words = tokenize_words(texts, NON_SPACE, lower=False)

    def count_bytes(byte_class: bytes) -> np.ndarray:
        mask = np.frombuffer(
            words.data.translate(bytes(byte in byte_class for byte in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_borders))

    word_bytes = np.bincount(
        words.owners, words.ends - words.starts, len(texts)
    ).astype(np.int64)
    return [
        words.counts,
        word_bytes - count_bytes(_CONTINUATION_BYTES),
        np.bincount(words.owners[_repeated_trigram_mask(words)], minlength=len(texts)),
        *_count_lines(texts, words),
        *map(count_bytes, _CHARACTER_CLASSES.values()),
    ]


def _repeated_trigram_mask(words: TokenizedTexts) -> np.ndarray:
    starts, trigram_hashes = words.shingles(words.hashes(), 3)
    repeated_starts = starts[
        pd.Series(chain(trigram_hashes, words.owners[starts]))
        .duplicated(keep=False)
        .to_numpy()
    ]
    mask = np.zeros(len(words.starts), bool)
    mask[np.add.outer(repeated_starts, range(3))] = True
    return mask


def _count_lines(texts: pa.Array, words: TokenizedTexts) -> list[np.ndarray]:
    lines = tokenize_words(texts, _NON_NEWLINE_MASK, lower=False)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_ids = lines.strings().dictionary_encode().indices.to_numpy()
    is_duplicate = (
        pd.Series(lines.owners * len(line_ids) + line_ids).duplicated().to_numpy()
    )
    return [
        np.bincount(lines.owners[mask], minlength=len(texts))
        for mask in (has_word, has_word & is_duplicate)
    ]
