import math
import random

import pytest

from patchmine.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import create_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    letter_words,
    generate_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


def reference_contamination_hits(
    text, items, window_words, shingle_words, percent
) -> tuple[set[int], list[str]]:
    words = letter_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = letter_words(item_text)
        length = min(len(item_words), window_words)
        width = min(length, shingle_words)
        offsets = range(length - width + 1)
        for item_start in range(len(item_words) - length + 1 if length else 0):
            for start in range(len(words) - length + 1):
                n_shared = sum(
                    words[start + i :][:width] == item_words[item_start + i :][:width]
                    for i in offsets
                )
                if n_shared >= math.ceil(len(offsets) * percent / 100):
                    hit_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
    return hit_positions, sorted(str(item_id) for item_id in matched_ids - {None})


@pytest.mark.parametrize("options", [(6, 3, 100), (7, 2, 60)])
def test_hits_match_brute_force_sliding_window(spark, no_broadcasts, options):
    rng = random.Random(2)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é", "7"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [
        *((i, random_text(i)) for i in range(5, 13)),
        (2, "One!"),
        (3, "x y"),
        (3, "x y"),
        (4, None),
    ]
    items += [(20, "..."), (None, "école y")]
    texts = (
        [random_text(i % 30) for i in range(90)]
        + EDGE_CASE_TEXTS
        + ["x", "y x y one", "école y"]
    )
    results = collect_by_id(
        find_contamination(
            documents(spark, enumerate(texts)), benchmark(spark, items), *options
        )
    )
    for doc_id, text in enumerate(texts):
        hit_positions, item_ids = reference_contamination_hits(text, items, *options)
        row = results[doc_id]
        assert (row["n_words"], row["n_hit"], row["items"]) == (
            len(letter_words(text)),
            len(hit_positions),
            item_ids,
        )
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == sorted(hit_positions)
    assert 20 < sum(row["n_hit"] > 0 for row in results.values()) < 85


def test_handles_long_texts_null_ids_and_duplicate_rows(spark):
    item_text = generate_text(1, 10)
    filler = generate_text(0, 300_000)
    clean_rows = [
        (None, None),
        (1, filler),
        (2, generate_text(1, 9)),
        (2, generate_text(1, 9)),
    ]
    df = documents(
        spark,
        [
            *clean_rows,
            (None, item_text),
            (1, f"{filler} {item_text}"),
            (3, item_text),
            (3, item_text),
        ],
    )
    result_df = drop_contaminated(df, benchmark(spark, [(1, item_text)]))
    assert (
        result_df.dtypes == df.dtypes
        and rows(result_df, "doc_id", "text") == clean_rows
    )


def test_handles_empty_inputs(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert rows(result_df.drop("text_hash")) == [(1, 2, [], 0, [])]
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [(1, "a b")])).count()
        == 0
    )
