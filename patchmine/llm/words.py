"""Vectorized word tokenization and hashing, using NumPy arrays over a single Arrow buffer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = range(256)

# ``bytes.translate`` tables that map word bytes to 1. Bytes of multi-byte characters are never delimiters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in _BYTES)
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in _BYTES)

# Multipliers from the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of values. ``first`` must already be hashed."""
    return mix64(first * _STEP + np.asarray(second).astype(np.uint64, copy=False))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset of ``data`` as a little-endian integer, zero-padding at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Word ``w`` is ``data[starts[w]:ends[w]]`` and belongs to text ``owners[w]``.

    Text ``t`` starts at byte offset ``text_borders[t]`` and word index ``borders[t]``, and ends where the next starts.
    """

    data: bytes
    text_borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray
    owners: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.borders)

    def strings(self) -> pa.Array:
        """Return all words as an Arrow array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        with_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2)).cast(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a deterministic, platform-independent 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        windows = sliding_uint64(self.data)
        hashes = (
            mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _STEP
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            tail_counts = (lengths[long_words] - 1) // 8
            word = np.repeat(long_words, tail_counts)
            offset = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
            chunks = (
                windows[self.starts[word] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
            )
            hashes[long_words] += np.add.reduceat(
                chain(mix64(chunks), offset), counts_to_offsets(tail_counts)[:-1]
            )
        return hashes

    def shingles(
        self, hashes: np.ndarray, width: int, step: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each shingle of ``width`` words spaced ``step`` apart within a text."""
        span = (width - 1) * step
        count = max(len(hashes) - span, 0)
        combined = hashes[:count]
        for offset in range(step, span + 1, step):
            combined = chain(combined, hashes[offset : offset + count])
        start_indices = np.flatnonzero(
            self.owners[:count] == self.owners[span : span + count]
        )
        return start_indices, combined[start_indices]


def tokenize_words(
    texts: pa.Array, word_bytes: bytes, lower: bool = True
) -> TokenizedTexts:
    """Split each text into maximal runs of ``word_bytes``, lowercasing ASCII letters by default."""
    data, text_offsets = to_utf8_buffer(texts)
    if lower:
        data = data.lower()
    in_word = np.frombuffer(data.translate(word_bytes), bool)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        data,
        text_offsets,
        starts,
        ends,
        offsets,
        np.repeat(np.arange(len(texts)), np.diff(offsets)),
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. On hashes, this is several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
