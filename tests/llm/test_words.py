import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patchmine.llm.documents import slice_batches
from patchmine.llm.words import ALPHANUMERIC, NON_SPACE, tokenize_words
from tests.llm.corpus import letter_words, lowercase_ascii, split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("aaaaaAZz0_ \n\x00\x1fÉé😀.", max_size=40), max_size=6
)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_words_and_hashes_match_reference_tokenization(texts):
    array = pa.array(["skipped", *texts], pa.string()).slice(1)
    for lookup_table, split in (
        (ALPHANUMERIC, letter_words),
        (NON_SPACE, lambda text: split_on_whitespace(lowercase_ascii(text))),
    ):
        words, expected = tokenize_words(array, lookup_table), [
            split(text) for text in texts
        ]
        flat_words = [word for text_words in expected for word in text_words]
        assert words.strings().to_pylist() == flat_words
        assert words.counts.tolist() == [len(text_words) for text_words in expected]
        assert (
            len(set(zip(flat_words, words.hashes())))
            == len(set(flat_words))
            == len(set(words.hashes()))
        )


def test_shingles_are_order_sensitive_and_do_not_span_texts():
    words = tokenize_words(pa.array(["a b a b", "a", "b a"]), NON_SPACE)
    starts, hashes = words.shingles(words.hashes(), 2)
    assert starts.tolist() == [0, 1, 2, 5]
    assert hashes[0] == hashes[2] != hashes[1] == hashes[3]


def test_slice_batches_does_not_split_texts():
    texts = ["a" * 6, None, "b" * 50, "", "c" * 6, "d" * 6]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(slices, []) == texts and len(slices) == 3
