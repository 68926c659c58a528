import itertools
import random

import numpy as np
import pytest

from patchmine.llm.minhash import CirculantMinHash, required_bands
from patchmine.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
)


def reference_duplicate_groups(texts: list, width: int) -> list[tuple]:
    tokenized = [split_on_whitespace(lowercase_ascii(text)) for text in texts]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for left, right in itertools.combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            merged_roots = roots[left], roots[right]
            roots = [
                min(merged_roots) if root in merged_roots else root for root in roots
            ]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("width", [2, 5])
def test_duplicate_groups_match_all_pairs_comparison(spark, width):
    rng = random.Random(width)
    texts = [
        edited(generate_text(i % 12, 150), rng.randrange(20 // width), rng)
        for i in range(120)
    ]
    texts += [make_numbered_words(start, start + 60) for start in range(0, 100, 5)]
    texts += [
        make_numbered_words(500, 500 + width - 1 + n_shingles)
        for n_shingles in (100, 80, 63)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one one",
        "one one one one one one",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), width)
    assert rows(result_df.drop("text_hash")) == reference_duplicate_groups(texts, width)


def test_oversized_lsh_buckets_do_not_lose_matches(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr("patchmine.llm.near_duplicates._MEMBERS_PER_BLOCK", 16)
    rng = random.Random(0)
    prefix = generate_text(0, 100)
    prefixed_texts = [f"{prefix} {generate_text(seed, 20)}" for seed in range(1, 80)]
    texts = prefixed_texts + [edited(text, 1, rng) for text in prefixed_texts[-10:]]
    texts += [
        f"{prefix} "
        + " ".join(generate_text(-seed, 12) for seed in rng.sample(range(1, 25), 3))
        for _ in range(80)
    ]
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), 2, band_rows=1)
    assert rows(result_df.drop("text_hash")) == reference_duplicate_groups(texts, 2)


def test_keeps_one_row_per_duplicate_group(spark):
    long_text = generate_text(0, 200_000)
    text = generate_text(1, 50)
    expected = [
        (None, None),
        (None, generate_text(2, 50)),
        (1, long_text),
        (3, ""),
        (3, ""),
        (4, text),
    ]
    df = documents(
        spark,
        [
            *expected,
            (2, f"other {long_text}"),
            (4, text),
            (None, text),
            (None, generate_text(2, 50)),
        ],
    )
    deduped = drop_near_duplicates(df)
    assert deduped.dtypes == df.dtypes and rows(deduped, "doc_id", "text") == expected
    assert drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("shared", [200, 500, 800])
def test_signature_agreement_estimates_jaccard_similarity(shared):
    shingles = np.random.default_rng(shared).integers(-(2**62), 2**62, 1000)
    minhash = CirculantMinHash(5, 500, 4)
    agreement = np.mean(
        minhash.signature(shingles[:shared]) == minhash.signature(shingles)
    )
    assert agreement == pytest.approx(shared / 1000, abs=0.04)


def test_required_bands_is_minimal_for_target_false_negative_rate():
    bands = required_bands(0.8, 6, 1e-6)
    assert (1 - 0.8**6) ** bands <= 1e-6 < (1 - 0.8**6) ** (bands - 1)
