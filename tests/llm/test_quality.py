import random
from collections import Counter

import numpy as np
import pytest

from patchmine.llm.quality import (
    Rule,
    adaptive_thresholds,
    drop_low_quality,
    evaluate_quality,
    measure_quality,
    sketch_signals,
)
from tests.helpers import create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_on_whitespace,
)


def reference_quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_hashtag_text(seed: int) -> str:
    return " ".join(f"#{word}" for word in generate_text(seed, 80).split())


def test_quality_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "é#", " ", " ", "\n", "\n", "\r", "<|>", "\u00a0"]
    texts = (
        ["".join(rng.choices(fragments, k=n)) for n in range(200)]
        + EDGE_CASE_TEXTS
        + [generate_text(0, 300_000)]
    )
    metrics_df = measure_quality(documents(spark, enumerate(texts)))
    actual = rows(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_merged_sketches_estimate_quartiles_within_one_bucket(spark):
    values = np.random.default_rng(0).lognormal(size=2000)
    rules = [Rule("size", "size", two_sided=True)]
    df = create_df(
        spark,
        "lang string, source string, size double",
        [("en", "web", value) for value in values],
    )
    merged_df = sketch_signals(df.filter("size < 1"), rules).union(
        sketch_signals(df.filter("size >= 1"), rules)
    )
    (quartiles,) = rows(adaptive_thresholds(merged_df, rules, reach=0), "low", "high")
    bucket_midpoints = np.multiply(quartiles, np.exp([0.01, -0.01]))
    assert bucket_midpoints == pytest.approx(
        np.quantile(values, [0.25, 0.75]), rel=0.015
    )


def test_thresholds_scale_with_iqr_and_vary_smoothly_with_source_size(spark):
    sources = {"narrow": np.linspace(9, 11, 2000), "wide": np.linspace(6, 14, 2000)}
    sources |= {f"{count:03d}": np.linspace(40, 60, count) for count in range(1, 121)}
    data = [("en", name, value) for name, values in sources.items() for value in values]
    rules = [Rule("size", "size")]
    sketches_df = sketch_signals(
        create_df(spark, "lang string, source string, size double", data), rules
    )
    *thresholds_by_size, narrow, wide = (
        high
        for _, high in rows(adaptive_thresholds(sketches_df, rules), "source", "high")
    )
    assert (narrow, wide) == pytest.approx((10.5 + 3 * 1, 12 + 3 * 4), abs=1.5)
    assert np.abs(np.diff(np.log(thresholds_by_size))).max() < 0.08


def test_verdicts_match_exact_quantiles_up_to_sketch_error(spark):
    counts = np.random.default_rng(1).lognormal(2.5, 1.1, 1500).astype(int) * (
        np.arange(1500) % 3 > 0
    )
    df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 60) + "#" * count)
            for doc_id, count in enumerate(counts)
        ],
    )
    is_kept = np.array(
        [
            row[1]
            for row in rows(
                evaluate_quality(df, [Rule("symbols", "n_symbols")]), "doc_id", "kept"
            )
        ]
    )
    q1, q3 = np.quantile(counts[counts > 0], [0.25, 0.75], method="inverted_cdf")
    exact_threshold = q3 + 3 * (q3 - q1)
    assert (
        is_kept[counts <= exact_threshold].all()
        and not is_kept[counts > 1.04 * exact_threshold].any()
        and not is_kept.all()
    )


def test_outliers_are_detected_per_source(spark, no_broadcasts):
    data = [
        (doc_id, generate_text(doc_id, 80), "en", "news")
        for doc_id in range(-2000, 100)
    ]
    data += [
        (doc_id, make_hashtag_text(doc_id), "en", "tags") for doc_id in range(100, 120)
    ]
    data += [
        (doc_id, make_hashtag_text(doc_id), None, None) for doc_id in range(120, 140)
    ]
    data += [
        (200, make_hashtag_text(0), "en", "news"),
        (201, make_hashtag_text(0), "en", "tiny"),
        (202, make_hashtag_text(0), "la", "tags"),
    ]
    data.append((203, generate_text(203, 80) + " Smith & Sons", "en", "news"))
    results = collect_by_id(evaluate_quality(documents(spark, data)))
    assert {
        doc_id: row["failed_rules"]
        for doc_id, row in results.items()
        if not row["kept"]
    } == {doc_id: ["symbols", "punctuation"] for doc_id in (200, 201, 202)}


def test_base_threshold_boundaries_and_edge_cases(spark):
    distinct_words = [f"word{'x' * (i % 3)}{chr(97 + i // 3)}" for i in range(78)]
    half_repeated, over_half_repeated = (
        " ".join(distinct_words[: 60 - n_repeated] + distinct_words[:n_repeated])
        for n_repeated in (15, 16)
    )
    valid_rows = [
        (None, " ".join(distinct_words[:50])),
        (1, half_repeated),
        (1, half_repeated),
    ]
    df = documents(
        spark,
        [
            *valid_rows,
            (1, over_half_repeated),
            (None, " ".join(distinct_words[:49])),
            *enumerate(EDGE_CASE_TEXTS),
        ],
    )
    filtered_df = drop_low_quality(df, rules=[Rule("symbols", "n_symbols")])
    assert (
        filtered_df.dtypes == df.dtypes
        and rows(filtered_df, "doc_id", "text") == valid_rows
    )
    assert drop_low_quality(documents(spark, [])).count() == 0
