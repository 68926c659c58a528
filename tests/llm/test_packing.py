import bisect
import itertools
import os
import random
import string
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer, normalizers

from patchmine.llm.packing import assemble_sequences, pack_pieces
from patchmine.llm.tokens import Encoder, tokenize_into_pieces
from tests.helpers import create_df, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    *"aTs'.,  \n1ÉİΣς\u0301\u00a0\u0085\x1c😀中_",
    "re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_idx = bisect.bisect_left(gaps, length)
        bisect.insort(
            gaps, (gaps.pop(best_idx) if best_idx < len(gaps) else capacity) - length
        )
    return len(gaps)


def count_valid_sequences(packed_df, capacity: int) -> int:
    sequences = itertools.groupby(
        rows(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    )
    spans_by_sequence = [[row[1:] for row in group] for _, group in sequences]
    for spans in spans_by_sequence:
        ends = list(itertools.accumulate(length for _, length in spans))
        assert [offset for offset, _ in spans] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(spans_by_sequence)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert encoder.by_word == by_word

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    @settings(database=None, deadline=None, max_examples=300)
    def assert_ids_match(texts):
        encoded = [
            ids.tolist()
            for ids, _ in encoder.encode([pa.array([text]) for text in texts])
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


@pytest.mark.parametrize("lexicon_bytes", [0, 5_000, 1 << 20])
def test_word_cache_does_not_change_token_ids(lexicon_bytes):
    encoder = Encoder(Path(get_tokenizer_path()).read_text(), lexicon_bytes)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for seed in [0, 1, 0, 2, 3, 2]:
        text = f"{generate_text(seed, 150)}, it's {generate_text(seed + 1, 20).upper()}. 12{seed}"
        ((ids, _),) = encoder.encode([pa.array([text])])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_trailing_punctuation_does_not_cause_cache_miss(monkeypatch):
    encoder = Encoder(Path(get_tokenizer_path()).read_text())
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    words = ["word", "Word", "café", "groß", "miał", "λέξη", "слово"]
    punctuation = '.,;:!?)"'
    list(encoder.encode([pa.array([*words, *punctuation])]))

    cache_misses = []
    encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda new_words: cache_misses.extend(new_words.to_pylist())
        or encode_words(new_words),
    )
    text = " ".join(
        word + mark for word in [*words, "new", "New"] for mark in punctuation
    )
    ((ids, _),) = encoder.encode([pa.array([text])])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert cache_misses == ["new"]


def test_words_with_common_letters_skip_per_word_normalization(monkeypatch):
    encoder = Encoder(Path(get_tokenizer_path()).read_text())
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    fallback_texts = []
    encode_each = encoder._encode_each
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda texts: fallback_texts.extend(texts) or encode_each(texts),
    )
    text = "Unseen Größenmaß ÉTÉ ΟΔΟΣ Привет 中文 x86"
    ((ids, _),) = encoder.encode([pa.array([text])])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert " ".join(fallback_texts).split() == ["中文", "x86"]


def test_multi_character_normalizer_is_applied_to_whole_words():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    text = "colours and flavour"
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), normalizers.Replace("our", "or")]
    )
    encoder = Encoder(tokenizer.to_str())
    ((ids, _),) = encoder.encode([pa.array([text])])
    assert (
        encoder.by_word
        and ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_punctuation_after_any_character_matches_reference_tokenizer():
    encoder = Encoder(Path(get_tokenizer_path()).read_text())
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    characters = [*map(chr, range(0x800)), *"\u0958\u212a中😀"]
    punctuated_texts = [
        " ".join(f"{mark}a{char}{mark}'s" for mark in string.punctuation) + char
        for char in characters
    ]
    for texts in ([None, *punctuated_texts, ""], [None, " "], []):
        ((ids, offsets),) = encoder.encode([pa.array(["left out", *texts])[1:]])
        actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
    assert encoder.by_word


def test_added_token_with_punctuation_is_not_split():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    text = "one <part.end> two"
    tokenizer.add_special_tokens(["<part.end>"])
    ((ids, _),) = Encoder(tokenizer.to_str()).encode([pa.array([text])])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_round_trip_through_packed_sequences(spark):
    data = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a " * 511),
        (21, "a " * 512),
        (None, generate_text(0, 50)),
        *[(22, generate_text(1, 9))] * 2,
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, data), get_tokenizer_path(), end_id=1, max_tokens=512
    )
    packed_df = pack_pieces(pieces_df.drop("ids"), 512)
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids, *_ in rows(assemble_sequences(pieces_df, packed_df))
    }
    assert count_valid_sequences(packed_df, 512) == len(sequences)

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in data:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 512, start, ids[start : start + 512])
            for start in range(0, len(ids), 512)
        ]
    placements = rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    actual = [
        (*piece, sequences[sequence_id][offset:][:length].tolist())
        for *piece, sequence_id, offset, length in placements
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    "draw",
    [lambda rng: rng.randint(1, 256), lambda rng: 1 + int(rng.expovariate(0.03)) % 256],
    ids=["uniform", "mostly short"],
)
def test_packing_is_within_one_percent_of_best_fit_decreasing(
    spark, no_broadcasts, draw
):
    rng = random.Random(0)
    lengths = [draw(rng) if i % 3 else 50 for i in range(3000)]
    packed_df = pack_pieces(
        create_df(spark, "id long, length long", enumerate(lengths)), 256
    )
    assert rows(packed_df, "id", "length") == list(enumerate(lengths))
    assert count_valid_sequences(packed_df, 256) <= 1.01 * best_fit_decreasing(
        lengths, 256
    )


def test_piece_is_assigned_to_best_fit_sequence(spark):
    packed_df = pack_pieces(
        create_df(spark, "length long", [(60,), (70,), (80,), (19,), (28,)]), 100
    )
    sequence_by_length = dict(rows(packed_df, "length", "sequence_id"))
    assert (sequence_by_length[28], sequence_by_length[19]) == (
        sequence_by_length[70],
        sequence_by_length[80],
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces_df = create_df(spark, "id long, length long", [(i, 3) for i in range(500)])
    packed_df = pack_pieces(pieces_df.coalesce(1), 100)
    assert rows(packed_df) == rows(pack_pieces(pieces_df.repartition(5), 100))
    assert count_valid_sequences(packed_df, 100) == 16


def test_handles_invalid_lengths_and_empty_input(spark):
    pieces_df = create_df(
        spark,
        "length long, size string, offset string",
        [(n, "a", "b") for n in (None, 0, 9, 10)],
    )
    packed_rows = rows(pack_pieces(pieces_df, 9))
    assert packed_rows == [
        (None, "a", None, None),
        (0, "a", None, None),
        (9, "a", 0, 0),
        (10, "a", None, None),
    ]
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), get_tokenizer_path(), 1, 9), 9
        ).count()
        == 0
    )


def test_tokenize_task_runs_on_worker_without_package_installed(spark, monkeypatch):
    df = documents(spark, [])
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, task, schema: task)
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda value: SimpleNamespace(value=value)
    )
    task = tokenize_into_pieces(df, get_tokenizer_path(), end_id=1, max_tokens=8)
    batch = pa.record_batch({"doc_id": [1], "text_hash": [0], "text": ["two words"]})
    worker_script = """
import pickle, sys
sys.modules["patchmine"] = None
task, batch = pickle.load(sys.stdin.buffer)
print(next(task([batch]))["length"][0])
"""
    assert (
        subprocess.check_output(
            [sys.executable, "-c", worker_script],
            input=cloudpickle.dumps((task, batch)),
        )
        == b"3\n"
    )
