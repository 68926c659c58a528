"""Circulant MinHash signatures of word shingles (Li and Li, "C-MinHash", ICML 2022).

Classic MinHash needs one permutation per signature coordinate. C-MinHash uses only two: the first randomizes the set,
and the second, circularly shifted by one position per coordinate, ranks its elements. A shingle's ranks for all
coordinates then form a contiguous slice of the second permutation, and the signature is the element-wise minimum of
those slices.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from patchmine.llm.words import NON_SPACE, chain, tokenize_words, sorted_distinct

# Size of the shingle hash space. Collisions make sets look more similar, so they do not cause missed matches.
_DIMENSION = 1 << 20
_SHINGLES_PER_BLOCK = 512


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text.

    A non-empty text with fewer than ``width`` words is treated as a single shingle.
    """
    words = tokenize_words(texts, NON_SPACE)
    hashes = words.hashes()
    shingle_starts, shingles = words.shingles(hashes, width)
    offsets = np.searchsorted(shingle_starts, words.borders)
    for row, word_count in enumerate(words.counts):
        if 0 < word_count < width:
            yield reduce(
                chain, hashes[words.borders[row] : words.borders[row + 1], None]
            ).view(np.int64)
        else:
            yield sorted_distinct(
                shingles[offsets[row] : offsets[row + 1]].view(np.int64)
            )


def required_bands(similarity: float, band_rows: int, miss_rate: float) -> int:
    """Return the LSH band count for a false negative rate of at most ``miss_rate`` at this Jaccard similarity."""
    return (
        1
        if similarity == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-(similarity**band_rows)))
    )


@dataclass
class CirculantMinHash:
    shingle_words: int
    bands: int
    band_rows: int
    seed: int = 0

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The first permutation, and the rank of each position under every shift of the second."""
        rng = np.random.default_rng(self.seed)
        signature_length = self.bands * self.band_rows
        permutation, ranks = (
            rng.permutation(_DIMENSION).astype(np.int32) for _ in range(2)
        )
        return permutation, sliding_window_view(
            np.append(ranks, ranks[: signature_length - 1]), signature_length
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        permutation, shifted_ranks = self._permutations
        positions = permutation[shingles & (_DIMENSION - 1)]
        min_ranks = np.full(shifted_ranks.shape[1], _DIMENSION, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_BLOCK):
            np.minimum(
                min_ranks,
                shifted_ranks[positions[start : start + _SHINGLES_PER_BLOCK]].min(
                    axis=0
                ),
                out=min_ranks,
            )
        return min_ranks

    def sign(self, texts: pa.Array) -> tuple[list[int], list[bytes], pa.Array]:
        """Return the size and 128-bit digest of each text's shingle set, and the LSH bucket of each signature band."""
        sets = list(shingle_sets(texts, self.shingle_words))
        signatures = np.array([self.signature(shingles) for shingles in sets]).reshape(
            -1, self.bands, self.band_rows
        )
        band_ids = np.arange(1, self.bands + 1, dtype=np.uint64)
        buckets = (
            reduce(chain, np.moveaxis(signatures, 2, 0), band_ids)
            .ravel()
            .view(np.int64)
        )
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        return (
            list(map(len, sets)),
            digests,
            pa.ListArray.from_arrays(self.bands * np.arange(len(sets) + 1), buckets),
        )
