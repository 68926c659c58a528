import random

import pytest

from patchmine.llm.licenses import Notice, scan_licenses
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    letter_words,
    generate_text,
)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def add_typos(rng: random.Random, phrase: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.choice([0, len(phrase) - 1, len(phrase), rng.randrange(len(phrase))])
        phrase = (
            phrase[:pos]
            + rng.choice(["", "x", "é", " "])
            + phrase[pos + rng.randrange(2) :]
        )
    return phrase


def test_min_edit_distance_matches_brute_force_over_word_spans(spark):
    notice = Notice("gpl", "gnu general public license", 3)
    rng = random.Random(1)
    # Synthetic misspellings of the notice phrase.
    texts = [
        f"{generate_text(n, n % 3)} {add_typos(rng, notice.phrase, n % 7)} {generate_text(n, n % 2)}"
        for n in range(300)
    ]
    results = collect_by_id(scan_licenses(documents(spark, enumerate(texts)), [notice]))
    for doc_id, words in enumerate(map(letter_words, texts)):
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(span, notice.phrase) for span in spans)
        matches = results[doc_id]["matches"]
        assert [match["edits"] for match in matches] == [min_distance] * (
            min_distance <= 3
        ), texts[doc_id]
        for match in matches:
            matched_words = letter_words(texts[doc_id][match["start"] : match["end"]])
            assert edit_distance(" ".join(matched_words), notice.phrase) == min_distance


def test_span_offsets_refer_to_original_text(spark):
    text = "Éé 😀 under the MIT\n  License; CC-BY cc by-NC, not acc by. Apache Licence"
    matches = collect_by_id(
        scan_licenses(documents(spark, [(0, "mit"), (1, "license"), (2, text)]))
    )[2]["matches"]
    assert [
        (
            match["label"],
            match["edits"],
            match["word"],
            text[match["start"] : match["end"]],
        )
        for match in matches
    ] == [
        ("mit", 0, 4, "MIT\n  License"),
        ("cc-by", 0, 6, "CC-BY"),
        ("cc-by", 0, 8, "cc by"),
        ("cc-by-nc", 0, 8, "cc by-NC"),
        ("apache", 1, 14, "Apache Licence"),
    ]


def test_handles_edge_case_rows_and_match_at_end_of_long_text(spark):
    long_text = generate_text(0, 300_000) + " mit license"
    df = documents(
        spark,
        [*((None, text) for text in EDGE_CASE_TEXTS), (7, long_text), (7, long_text)],
    )
    results = rows(scan_licenses(df).select("doc_id", "n_words", "matches.word"))
    assert (
        results
        == [
            *(
                (None, n, [])
                for n in sorted(len(letter_words(text)) for text in EDGE_CASE_TEXTS)
            )
        ]
        + [(7, 300_002, [300_000])] * 2
    )
    assert scan_licenses(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "phrase, edits", [("MIT license", 0), ("cc-by", 0), ("", 0), ("gpl", 2)]
)
def test_rejects_invalid_notices(phrase, edits):
    with pytest.raises(ValueError):
        Notice("label", phrase, edits)
