"""Tokenize documents and split the token ids into pieces, using a ``tokenizers`` tokenizer file."""

import itertools
import json
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from patchmine.llm.documents import doc_id, map_slices, text_hash
from patchmine.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    counts_to_offsets,
    tokenize_words,
    concat_ranges,
    to_utf8_buffer,
)

PIECE_SCHEMA = (
    "doc_id long, text_hash long, piece int, start long, length long, ids binary"
)

_WORDS_PER_CALL = 1_000

# Per-worker cache size. The cache keeps the first words seen, which include all the frequent ones.
_WORD_CACHE_BYTES = 24 << 20

# Punctuation after a letter starts a new word; otherwise every word and punctuation pair would be a distinct word.
# The excluded characters are common in special tokens.
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "_|>]")
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))

# Covers cases that a tokenizer might encode differently once the text is split into words.
_PROBE_TEXT = "It's 12.5,  A.B., e.g.\tOK?. Née, x\u0301.\n\nThe END,'s  word. (Où; да!) Naß: ναι? "

# Latin, Greek and Cyrillic letters. The dotted capital I is excluded because its lowercase form ends in a non-letter.
_LETTER_RANGES = [
    range(0x41, 0x130),
    range(0x131, 0x180),
    range(0x386, 0x3CF),
    range(0x400, 0x460),
]
_LETTERS = "".join(filter(str.isalpha, map(chr, itertools.chain(*_LETTER_RANGES))))

# Normalizer and pre-tokenizer steps, and their regex patterns, that never split a run of these letters and transform
# each letter independently of its context. The second pattern is the one used by CLIP tokenizers.
_PER_CHARACTER_STEPS = {
    "NFC",
    "Lowercase",
    "ByteLevel",
    "Whitespace",
    "WhitespaceSplit",
}
_PER_CHARACTER_PATTERNS = {
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split the ids into pieces of ``max_tokens`` (the last may be shorter).

    Rows follow ``PIECE_SCHEMA``: ``piece`` is the zero-based piece index, ``start`` is its token offset within the
    document, and ``ids`` holds little-endian 32-bit integers. Null text is treated as empty, producing one piece with
    a single id. Every input row is encoded regardless of its id, other columns are ignored, and empty input produces
    empty output. The tokenizer file is read on the driver and broadcast to the executors.
    """
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_bytes()}
    )

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        # A worker caches a broadcast while its tasks use it, so they share one encoder, released with the broadcast.
        if "encoder" not in broadcast_state.value:
            # Spark allocates one core per task, so the library's own threads would only add memory overhead.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"].decode()
            )
        ((ids, offsets),) = broadcast_state.value["encoder"].encode([batch["text"]])
        text_indices, *columns = _pieces(
            np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1, max_tokens
        )
        return [*batch.drop_columns("text").take(text_indices).columns, *columns]

    return map_slices(
        documents.select(doc_id(), text_hash(), "text"), tokenize_batch, PIECE_SCHEMA
    )


def _pieces(ids: np.ndarray, token_counts: np.ndarray, max_tokens: int) -> tuple:
    """Split concatenated ids into pieces, returning each one's text index, piece index, start, length and bytes."""
    piece_counts = -(-token_counts // max_tokens)
    text_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        token_counts[text_indices] - piece_indices * max_tokens, max_tokens
    )
    buffers = [
        None,
        pa.py_buffer(4 * counts_to_offsets(lengths)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    piece_bytes = pa.Array.from_buffers(pa.large_binary(), len(text_indices), buffers)
    return text_indices, piece_indices, piece_indices * max_tokens, lengths, piece_bytes


def _letter_ends() -> np.ndarray:
    """Build a lookup table of whether the second of two consecutive UTF-8 bytes ends a character in ``_LETTERS``."""
    table = np.zeros((256, 256), bool)
    for letter in _LETTERS:
        table[..., *letter.encode()] = True
    return table


def _split_words(
    texts: pa.Array, letter_ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and before punctuation that follows a letter. Return the words and per-text offsets."""
    data, text_offsets = to_utf8_buffer(texts)
    punct_positions = np.flatnonzero(
        np.frombuffer(data.translate(_IS_PUNCTUATION), bool)
    )
    padded = np.frombuffer(b"  " + data, np.uint8)
    split_offsets = np.sort(
        np.concatenate(
            [
                text_offsets,
                punct_positions[
                    letter_ends[padded[punct_positions], padded[punct_positions + 1]]
                ],
            ]
        )
    )
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(split_offsets) - 1,
        [None, pa.py_buffer(split_offsets), pa.py_buffer(data)],
    )
    words = tokenize_words(segments, NON_SPACE, lower=False)
    return words.strings(), np.searchsorted(words.starts, text_offsets)


class _WordCache:
    """Word-to-token-id cache backed by flat arrays. Words are looked up by hash, then verified by full comparison."""

    def __init__(self):
        # The empty word never occurs in a text. It is a sentinel that sorts last, keeping every search in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._numbers = np.zeros(1, np.int32)
        self._words = pa.array([""])
        self._ids = np.zeros(0, np.uint32)
        self._borders = np.zeros(2, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in vars(self).values())

    def look_up(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of cache hits, the concatenated token ids of the hits, and the token count of each."""
        # Binary searches for sorted keys follow nearly the same path, which improves CPU cache locality.
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int32)
        indices[order] = self._numbers[np.searchsorted(self._hashes, hashes[order])]
        is_cached = pc.equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )
        starts = self._borders[indices[is_cached]]
        ends = self._borders[indices[is_cached] + 1]
        return is_cached, self._ids[concat_ranges(starts, ends - starts)], ends - starts

    def add(
        self, words: pa.Array, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._numbers = np.insert(
            self._numbers, insert_positions, len(self._words) + order
        )
        self._borders = np.append(
            self._borders, len(self._ids) + np.cumsum(counts, dtype=np.int32)
        )
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.append(
            self._ids, ids
        )


def _is_per_character_step(step: dict) -> bool:
    if step["type"] == "Sequence":
        return all(
            map(
                _is_per_character_step,
                step.get("normalizers", []) + step.get("pretokenizers", []),
            )
        )
    return (
        step["type"] in _PER_CHARACTER_STEPS
        or step.get("pattern", {}).get("Regex") in _PER_CHARACTER_PATTERNS
    )


class _FastWordEncoder:
    """Encodes words made of ``_LETTERS`` by calling the tokenizer's model directly.

    The normalizer and pre-tokenizer take nearly as long as the model, so they are replaced by a precomputed per-letter
    translation table. If either step might depend on a letter's context, this fast path covers no words.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._letters = ""
        self._spellings = {ord(" "): " "}
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = WhitespaceSplit()
        steps = normalizer, pre_tokenizer = (
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
        )
        if all(
            step is not None and _is_per_character_step(json.loads(step.__getstate__()))
            for step in steps
        ):
            for letter in _LETTERS:
                parts = pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
                self._spellings[ord(letter)] = "".join(part for part, _ in parts)
            if (
                self.encode(_LETTERS).tolist()
                == tokenizer.encode(_LETTERS, add_special_tokens=False).ids
            ):
                self._letters = _LETTERS

    def covers(self, words: pa.Array) -> np.ndarray:
        return pc.binary_length(pc.utf8_ltrim(words, self._letters)).to_numpy() == 0

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for a space-separated string of words that pass ``covers``."""
        (encoding,) = self._model_only.encode_batch_fast(
            [text.translate(self._spellings)], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    A tokenizer that uses an end-of-word suffix, drops whitespace and ignores case encodes a word the same way in any
    context. For such tokenizers, only distinct words are passed to the library, which is several times faster.
    About ``cache_bytes`` of words and their ids are cached across calls, which never affects the result.
    """

    def __init__(self, definition: str, cache_bytes: int = _WORD_CACHE_BYTES):
        self._lexicon_bytes = cache_bytes
        self._lexicon = _WordCache()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.by_word = bool(suffix)
        if suffix:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._letter_ends, self._speller = _letter_ends(), _FastWordEncoder(
                self._tokenizer
            )
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            probe = _PROBE_TEXT + " ".join(
                f"{token} a{token}a" for token in [*_PUNCTUATION, *added_tokens]
            )
            ids, _ = self._encode_by_word(pa.array([probe]))
            self.by_word = np.array_equal(ids, self._encode_each([probe])[0])

    def encode(
        self, batches: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return the concatenated token ids and per-text offsets for each batch of texts."""
        if self.by_word:
            return map(self._encode_by_word, batches)
        encoded = (
            self._encode_each(texts.fill_null("").to_pylist()) for texts in batches
        )
        return ((ids, counts_to_offsets(counts)) for ids, counts in encoded)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_words(texts, self._letter_ends)
        dict_encoded = words.dictionary_encode()
        case_folded = pc.if_else(
            pc.utf8_is_alpha(dict_encoded.dictionary),
            pc.ascii_lower(dict_encoded.dictionary),
            dict_encoded.dictionary,
        )
        ids, *spans = self._encode_vocabulary(case_folded)
        starts, counts = (
            array.take(dict_encoded.indices.to_numpy()) for array in spans
        )
        return (
            ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[text_offsets],
        )

    def _encode_vocabulary(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words using the cache, returning the token ids and each word's start offset and token count."""
        hashes = _hashes(words)
        is_cached, *cached = self._lexicon.look_up(words, hashes)
        misses = words.filter(~is_cached).dictionary_encode()
        encoded = self._encode_words(misses.dictionary)
        miss_indices = misses.indices.to_numpy()
        if self._lexicon.nbytes < self._lexicon_bytes:
            _, first_indices = np.unique(miss_indices, return_index=True)
            self._lexicon.add(
                misses.dictionary, hashes[~is_cached][first_indices], *encoded
            )
        ids, counts = map(np.concatenate, zip(cached, encoded))
        positions = np.cumsum(is_cached) - 1
        positions[~is_cached] = is_cached.sum() + miss_indices
        return ids, counts_to_offsets(counts)[positions], counts[positions]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and the token count of each."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        use_fast_path = self._speller.covers(words)
        fast_indices, alpha_indices, other_indices = map(
            np.flatnonzero,
            [use_fast_path, is_alpha & ~use_fast_path, ~is_alpha & ~use_fast_path],
        )
        encoded = [
            self._encode_plain(words.take(fast_indices), self._speller.encode),
            self._encode_plain(
                words.take(alpha_indices), lambda text: self._encode_each([text])[0]
            ),
            self._encode_other(words.take(other_indices)),
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        positions = np.argsort(
            np.concatenate([fast_indices, alpha_indices, other_indices])
        )
        return (
            ids[concat_ranges(counts_to_offsets(counts)[positions], counts[positions])],
            counts[positions],
        )

    def _encode_plain(
        self, words: pa.Array, encode: Callable[[str], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words in joined batches, splitting at end-of-word tokens if each word has exactly one."""
        ids = np.concatenate([encode(" ".join(batch)) for batch in _batch_words(words)])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.diff(ends, prepend=0))
            if len(ends) == len(words)
            else self._encode_other(words)
        )

    def _encode_other(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        return tuple(
            map(np.concatenate, zip(*map(self._encode_each, _batch_words(words))))
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            itertools.chain.from_iterable(id_lists), np.uint32
        ), np.fromiter(map(len, id_lists), np.int64)


def _hashes(words: pa.Array) -> np.ndarray:
    """Hash each word by treating it as a single-word text."""
    (data, offsets), indices = to_utf8_buffer(words), np.arange(len(words) + 1)
    return TokenizedTexts(
        data, offsets, offsets[:-1], offsets[1:], indices, indices[:-1]
    ).hashes()


def _batch_words(words: pa.Array) -> Iterator[list[str]]:
    # Avoid ``to_pylist``: it creates an Arrow scalar per word first, which is ten times slower.
    strings = words.to_numpy(zero_copy_only=False).tolist()
    return (
        strings[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words) or 1, _WORDS_PER_CALL)
    )
