"""Code normalization, line edits and rewrite templates for matching bug patterns regardless of variable names."""

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from patchmine.functions.binding import let
from patchmine.functions.line_matching import match_common_lines

# Matches an identifier or number that is not a function call. Function names are kept as they carry the semantics.
_VARIABLE_PATTERN = r"(?<!\w)\w++(?!\()"
_WORD_PATTERN = re.compile(r"\w+", re.ASCII)
_LINE_PATTERN = r"[^\n]*\n|[^\n]+"


def code_lines(code: Column | str) -> Column:
    """Split code into lines, preserving line endings."""
    return regexp_extract_all(code, lit(_LINE_PATTERN), 0)


def variables(line: Column | str) -> Column:
    """Extract a line's variables in order, including duplicates."""
    return regexp_extract_all(line, lit(_VARIABLE_PATTERN), 0)


def normalize_lines(code: Column | str) -> Column:
    """Split code into lines, removing whitespace and replacing every variable with ``_``."""
    return split(
        regexp_replace(regexp_replace(code, _VARIABLE_PATTERN, "_"), r"[ \t\r]+", ""),
        "\n",
    )


def line_edits(before: Column | str, after: Column | str) -> Column:
    """Return a fix as per-line edits: ``line_pos``, the ``old`` line, and the ``new`` lines that replace it.

    ``new`` is null for a deletion and excludes the old line's indentation. Insertions are anchored to the following
    line, so a guard clause stays with the code it protects. Insertions at the end are anchored to the last line.
    """
    return arrow_udf(
        _compute_edits_batch, "array<struct<line_pos: int, old: string, new: string>>"
    )(before, after)


def build_rewrite_template(old_line: Column | str, new_line: Column | str) -> Column:
    """Encode the new line as an array that alternates literal text with indexes into the old line's variables."""
    # Use a UDF because Spark's lookups are linear scans, which is quadratic overall on long lines of minified code.
    return arrow_udf(_build_templates_batch, "array<string>")(
        variables(old_line), new_line
    )


def apply_template(line: Column, template: Column) -> Column:
    """Rewrite a line using a template, preserving its indentation and line ending. A null template deletes the line."""

    def render_template(names: Column) -> Column:
        def render_token(token: Column, index: Column) -> Column:
            return when(index % 2 == 0, token).otherwise(
                get(names, token.try_cast("int"))
            )

        return array_join(transform(template, render_token), "")

    indent = regexp_extract(line, r"^[ \t]*", 0)
    line_end = regexp_extract(line, r"\r?\n\z", 0)
    line_break = concat(when(line_end == "\r\n", line_end).otherwise("\n"), indent)
    lines = replace(let(variables(line), render_template), lit("\n"), line_break)
    return coalesce(concat(indent, lines, line_end), lit(""))


def _compute_edits_batch(befores: pa.Array, afters: pa.Array) -> pa.Array:
    edit_type = pa.struct(
        {"line_pos": pa.int32(), "old": pa.string(), "new": pa.string()}
    )
    return pa.array(
        map(_compute_edits, befores.to_pylist(), afters.to_pylist()),
        pa.list_(edit_type),
    )


def _compute_edits(before: str | None, after: str | None) -> list[tuple]:
    if not before or after is None:
        return []
    old = re.findall(_LINE_PATTERN, before)
    new = re.findall(_LINE_PATTERN, after)
    replacements: list[list[str]] = [[] for _ in old]
    old_start = new_start = 0
    for old_end, new_end in [*match_common_lines(old, new), (len(old), len(new))]:
        max_anchor_pos = min(max(old_start, old_end - 1), len(old) - 1)
        for anchor_pos, line in enumerate(new[new_start:new_end], old_start):
            replacements[min(anchor_pos, max_anchor_pos)].append(line)
        if old_end < len(old):
            replacements[old_end].append(old[old_end])
        old_start, new_start = old_end + 1, new_end + 1

    def dedent(lines: list[str], anchor: str) -> str | None:
        indent = anchor[: len(anchor) - len(anchor.lstrip(" \t"))]
        return (
            "\n".join(line.removeprefix(indent).rstrip("\r\n") for line in lines)
            if lines
            else None
        )

    return [
        (pos, old[pos], dedent(lines, old[pos]))
        for pos, lines in enumerate(replacements)
        if lines != [old[pos]]
    ]


def _build_templates_batch(names: pa.Array, lines: pa.Array) -> pa.Array:
    return pa.array(
        map(_build_template, names.to_pylist(), lines.to_pylist()),
        pa.list_(pa.string()),
    )


def _build_template(names: list[str] | None, line: str | None) -> list[str] | None:
    if names is None or line is None:
        return None
    first_index_by_name = {
        name: index for index, name in reversed(list(enumerate(names)))
    }
    line = line.strip(" \t\r\n")
    tokens, offset = [], 0
    for match in _WORD_PATTERN.finditer(line):
        if match[0] in first_index_by_name:
            tokens += [line[offset : match.start()], str(first_index_by_name[match[0]])]
            offset = match.end()
    return [*tokens, line[offset:]]
