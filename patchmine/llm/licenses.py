"""Detect short licence notices with fuzzy matching.

If a phrase occurs with at most k edits, at least one of its k + 1 segments (seeds) occurs unchanged. An Aho-Corasick
automaton finds all seeds in one pass, and the ``regex`` library's fuzzy matching then verifies only a small window
around each hit. No shuffle is required.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from patchmine.llm.documents import doc_id, compute_text_metrics
from patchmine.llm.words import ALPHANUMERIC, TokenizedTexts, tokenize_words


@dataclass(frozen=True)
class Notice:
    """A licence ``phrase`` of lower-case words separated by single spaces, and the maximum edit distance of a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if (
            " ".join(
                tokenize_words(pa.array([self.phrase]), ALPHANUMERIC)
                .strings()
                .to_pylist()
            )
            != self.phrase
        ):
            raise ValueError(
                f"{self.phrase!r} is not made of lower-case words and single spaces"
            )
        if not 0 <= 2 * self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")

    def seeds(self) -> list[tuple[int, str]]:
        """Split the phrase into ``(offset, seed)`` pairs. Every match contains at least one seed unchanged."""
        num_seeds = self.max_edits + 1
        offsets = [len(self.phrase) * i // num_seeds for i in range(num_seeds + 1)]
        return [
            (start, self.phrase[start:end]) for start, end in zip(offsets, offsets[1:])
        ]


# Names of common licences and the opening words of their notices. Allows roughly one edit per ten characters.
NOTICES = (
    Notice("agpl", "gnu affero general public license", 2),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache", "apache license", 1),
    Notice("apache", "licensed under the apache", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("epl", "eclipse public license", 2),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 2),
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
)

_MATCH_SCHEMA = "struct<label: string, phrase: string, edits: int, word: long, start: long, end: long>"


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Scan each full text for notices and return ``doc_id``, ``n_words`` and the ``matches``, ordered by position.

    Texts are tokenized into alphanumeric words, so case, punctuation and line breaks do not count as edits, and
    matches align with word boundaries. Each match has the notice's ``label`` and ``phrase``, the minimum number of
    ``edits``, the zero-based index of its first ``word``, and its ``start`` and ``end`` code point offsets in the
    original text. Every exact match is reported. A fuzzy match is skipped if it overlaps an equally good or better
    match of the same notice.

    Returns one row per input row, regardless of id. A null text has no words. Other columns are ignored.
    """
    scanner = _NoticeScanner(notices)
    return compute_text_metrics(
        documents.select(doc_id(), "text"),
        scanner.scan,
        f"n_words long, matches array<{_MATCH_SCHEMA}>",
    )


class _NoticeScanner:
    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("there is no notice to look for")
        self.notices = list(dict.fromkeys(notices))
        self.automaton = ahocorasick.Automaton()
        for notice_id, notice in enumerate(self.notices):
            for offset, seed in notice.seeds():
                self.automaton.add_word(
                    seed,
                    [*self.automaton.get(seed, []), (notice_id, offset + len(seed))],
                )
        self.automaton.make_automaton()
        self.patterns = [
            [
                regex.compile(f" (?:{regex.escape(notice.phrase)}){{e<={edits}}} ")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in self.notices
        ]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        words = tokenize_words(texts, ALPHANUMERIC)
        normalized = pc.binary_join(
            pa.LargeListArray.from_arrays(words.borders, words.strings()), " "
        )
        return words.counts, [
            self._matches(f" {text} ", words, row)
            for row, text in enumerate(normalized.to_pylist())
        ]

    def _matches(
        self, padded_text: str, words: TokenizedTexts, row: int
    ) -> list[tuple]:
        """Return the matches in one text, given as space-separated words with a leading and a trailing space."""
        verified = sorted(set(self._verified(padded_text)))
        if not verified:
            return []
        space_offsets = np.flatnonzero(
            np.frombuffer(padded_text.encode("utf-32-le"), np.uint32) == ord(" ")
        )
        starts, ends = _code_point_spans(words, row)
        matches, matched_words = [], set()
        for edits, notice_id, space_before, space_after in verified:
            first_word, stop_index = np.searchsorted(
                space_offsets, [space_before, space_after]
            ).tolist()
            covered_words = {
                (notice_id, word) for word in range(first_word, stop_index)
            }
            if not edits or matched_words.isdisjoint(covered_words):
                matched_words |= covered_words
                notice = self.notices[notice_id]
                matches.append(
                    (
                        notice.label,
                        notice.phrase,
                        edits,
                        first_word,
                        starts[first_word],
                        ends[stop_index - 1],
                    )
                )
        return sorted(matches, key=lambda match: (match[3:], match))

    def _verified(self, padded_text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield the edit count, notice index and enclosing space offsets of the best match around each seed hit."""
        candidates = {
            (notice_id, end - offset)
            for end, hits in self.automaton.iter(padded_text)
            for notice_id, offset in hits
        }
        for notice_id, start in candidates:
            notice, patterns = self.notices[notice_id], self.patterns[notice_id]
            window = (
                max(start - notice.max_edits, 0),
                start + len(notice.phrase) + 2 + notice.max_edits,
            )
            if start >= 0 and padded_text.startswith(f" {notice.phrase} ", start):
                yield 0, notice_id, start, start + len(notice.phrase) + 1
            elif patterns[-1].search(padded_text, *window):
                attempts = enumerate(
                    pattern.search(padded_text, *window) for pattern in patterns
                )
                edits, match = next(attempt for attempt in attempts if attempt[1])
                yield edits, notice_id, match.start(), match.end() - 1


def _code_point_spans(words: TokenizedTexts, row: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the words in one text, in code points relative to that text."""
    begin, end = words.text_borders[row : row + 2]
    lead_bytes = begin + np.flatnonzero(
        np.frombuffer(words.data, np.uint8)[begin:end] & 0xC0 != 0x80
    )
    word_slice = slice(*words.borders[row : row + 2])
    return np.searchsorted(lead_bytes, words.starts[word_slice]), np.searchsorted(
        lead_bytes, words.ends[word_slice]
    )
