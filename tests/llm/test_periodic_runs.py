import hashlib
import itertools
import os
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patchmine.llm.periodic_runs import find_runs, compute_runs, summarise_runs
from patchmine.llm.suffix_trees import SuffixTrees
from patchmine.llm.words import counts_to_offsets
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_on_whitespace,
)

TEXTS = st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=4)


def reference_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Find runs by brute force over all periods and positions, keeping only the smallest period for each span."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        ).tolist()
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if end - start + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_summary(words: list[str]) -> tuple:
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    top_run_stats = (*top_run, 1000 * top_run[1] // top_run[2]) if runs else (None,) * 4
    return (
        len(runs),
        *top_run_stats,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed)
        ),
    )


@given(TEXTS)
@settings(database=None, deadline=None)
def test_suffix_trees_sort_suffixes_and_compute_common_prefix_lengths(texts):
    texts = [[*text, 0] for text in texts]
    offsets = counts_to_offsets(list(map(len, texts)))
    trees = SuffixTrees.of(np.concatenate(texts), offsets)
    for text, offset in zip(texts, offsets):
        positions = range(len(text))
        assert sorted(positions, key=lambda pos: trees.visits[offset + pos]) == sorted(
            positions, key=lambda pos: text[pos:]
        )
        pairs = np.array(list(itertools.permutations(positions, 2)), int).reshape(-1, 2)
        expected = [
            len(os.path.commonprefix([text[first:], text[second:]]))
            for first, second in pairs
        ]
        assert trees.common_lengths(*(pairs + offset).T).tolist() == expected


@given(TEXTS, st.integers(2, 4), st.integers(0, 7))
@settings(database=None, deadline=None, max_examples=300)
def test_runs_match_brute_force(texts, min_repeats, min_words):
    offsets = counts_to_offsets(list(map(len, texts)))
    actual = compute_runs(
        np.array(list(itertools.chain(*texts)), int), offsets, min_repeats, min_words
    )
    assert list(zip(*actual)) == [
        (offset + start, length, period)
        for text, offset in zip(texts, offsets)
        for start, length, period in reference_runs(text, min_repeats, min_words)
    ]


def test_nested_runs_are_listed_and_collapsed(spark):
    text = "Intro\t" + ("ha " * 6 + "again\n") * 4 + "Ha end"
    (result,) = collect_by_id(find_runs(documents(spark, [(1, text)]))).values()
    assert [tuple(run.values()) for run in result["runs"]] == [
        (1, 6, 1),
        (1, 28, 7),
        (8, 6, 1),
        (15, 6, 1),
        (22, 6, 1),
    ]
    assert (result["n_words"], result["collapsed"]) == (31, "Intro ha again Ha end")


def test_summary_handles_ties_below_threshold_repeats_and_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 5, "a b " * 3 + "a"]
    texts += ["x " * 8 + "a b " * 8 + "é " * 8, "a b c " * 4 + "a " + "d e " * 4 + "d"]
    data = [*enumerate(texts), (9, texts[9]), (None, "z " * 6)]
    expected = [
        (doc_id, *reference_summary(split_on_whitespace(text))) for doc_id, text in data
    ]
    assert sorted(
        rows(summarise_runs(find_runs(documents(spark, data)))), key=str
    ) == sorted(expected, key=str)


def test_handles_long_period_and_high_repeat_count(spark):
    verse = f"Verse {generate_text(1, 20_000)} "
    results = collect_by_id(
        find_runs(documents(spark, [(1, "Title " + verse * 4), (2, "la " * 200_000)]))
    )
    assert {"start": 1, "length": 80_004, "period": 20_001} in results[1]["runs"]
    assert (results[2]["runs"], results[2]["collapsed"]) == (
        [{"start": 0, "length": 200_000, "period": 1}],
        "la",
    )


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert summarise_runs(find_runs(documents(spark, []))).count() == 0
    assert rows(find_runs(documents(spark, [(1, None)]))) == [(1, 0, [], "")]
    with pytest.raises(ValueError, match="twice"):
        find_runs(documents(spark, []), min_repeats=1)
