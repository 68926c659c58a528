"""Linear-space longest common subsequence (LCS) matching of lines between two versions of code.

Uses Hirschberg's algorithm, which bisects the old version and finds the optimal split point in the new one. Each row
of the LCS length table is packed into one integer (Crochemore et al., "A fast and practical bit-vector algorithm",
2001). Frequent lines are never discarded as junk, so the same fix yields the same edits regardless of hunk length.
"""

from collections.abc import Iterator, Sequence

import numpy as np


def match_common_lines(
    old: Sequence[str], new: Sequence[str]
) -> Iterator[tuple[int, int]]:
    """Yield the ``(old_index, new_index)`` pairs of a longest common subsequence of lines, in order."""
    line_ids = {line: line_id for line_id, line in enumerate([*old, *new])}
    return _lcs_pairs(
        *(
            np.array([line_ids[line] for line in lines], np.int32)
            for lines in (old, new)
        ),
        0,
        0
    )


def _lcs_pairs(
    old: np.ndarray, new: np.ndarray, old_start: int, new_start: int
) -> Iterator[tuple[int, int]]:
    prefix_len = _common_prefix_length(old, new)
    suffix_len = _common_prefix_length(old[prefix_len:][::-1], new[prefix_len:][::-1])
    yield from (
        (old_start + offset, new_start + offset) for offset in range(prefix_len)
    )
    old, new = (
        old[prefix_len : len(old) - suffix_len],
        new[prefix_len : len(new) - suffix_len],
    )
    old_start, new_start = old_start + prefix_len, new_start + prefix_len

    if len(old) == 1:
        yield from (
            (old_start, new_start + int(index))
            for index in np.flatnonzero(new == old[0])[:1]
        )
    elif not set(old.tolist()).isdisjoint(new.tolist()):
        mid = len(old) // 2
        split = int(
            np.argmax(
                _lcs_lengths(old[:mid], new)
                + _lcs_lengths(old[mid:][::-1], new[::-1])[::-1]
            )
        )
        yield from _lcs_pairs(old[:mid], new[:split], old_start, new_start)
        yield from _lcs_pairs(
            old[mid:], new[split:], old_start + mid, new_start + split
        )
    yield from (
        (old_start + len(old) + offset, new_start + len(new) + offset)
        for offset in range(suffix_len)
    )


def _common_prefix_length(old: np.ndarray, new: np.ndarray) -> int:
    return int(np.argmin(np.append(old[: len(new)] == new[: len(old)], False)))


def _lcs_lengths(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``old`` and each prefix of ``new``. ``row_bits`` has a 1 where it does not increase."""
    mask = row_bits = (1 << len(new)) - 1
    for line_id in old:
        match_bits = row_bits & int.from_bytes(
            np.packbits(new == line_id, bitorder="little"), "little"
        )
        row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & mask
    increments = np.frombuffer(
        (mask - row_bits).to_bytes(len(new) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.cumsum(
            np.unpackbits(increments, count=len(new), bitorder="little"), dtype=np.int64
        ),
    )
