"""Column functions for tokenizing code and prose."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

# Matches runs of characters other than Unicode whitespace and U+001C to U+001F, like ``str.split``. Listing
# printable ASCII first does not change the matches, but skips the slower Unicode lookup for most characters.
_WORD_PATTERN = r"(?U)[!-~[^\s\x1c-\x1f]]+"


def words(lines: Column | str) -> Column:
    """Split an array of lines into words, preserving order. Null arrays and null lines produce no words."""
    return regexp_extract_all(concat_ws(" ", lines), lit(_WORD_PATTERN), 0)


def word_count(lines: Column | str) -> Column:
    return array_size(words(lines))


def word_lengths(lines: Column | str) -> Column:
    """Return the length of each word in code points."""
    return transform(words(lines), lambda word: length(word))


def name_tokens(text: Column | str) -> Column:
    """Extract the distinct runs of ASCII letters, digits and ``_`` from a string or an array of lines."""
    return array_distinct(regexp_extract_all(concat_ws(" ", text), lit(r"\w+"), 0))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two token sets, or 0 if both are empty."""
    intersection_size = array_size(array_intersect(left, right))
    return intersection_size / greatest(array_size(array_union(left, right)), lit(1))


def prose_tokens(*texts: Column | str) -> Column:
    """Tokenize text in any language into distinct lowercase words. Han and kana are split into characters."""
    cjk_scripts = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
    pattern = rf"[a-z0-9[\p{{L}}\p{{M}}&&[^{cjk_scripts}]]]+|[{cjk_scripts}]"
    return array_distinct(
        regexp_extract_all(lower(concat_ws(" ", *texts)), lit(pattern), 0)
    )


def prefix_tokens(tag: str, tokens: Column) -> Column:
    """Prefix each token with a source tag so that a model can weight each source separately."""
    return transform(tokens, lambda token: concat(lit(f"{tag}:"), token))
