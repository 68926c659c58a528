"""Column expressions for parsing git-format diffs and patch emails.

A diff is split into files and each file into *sections*: its header, then one section per hunk. The split
consumes the leading ``diff --git `` and ``@@ -`` delimiters. Only a line feed terminates a line, hence the
``d`` (UNIX_LINES) flag in the patterns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    conv,
    length,
    lit,
    lpad,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    timestamp_seconds,
    transform,
    translate,
    try_make_timestamp,
    unhex,
    unix_seconds,
    when,
)

from patchmine.functions.binding import let
from patchmine.functions.text_values import regexp_extract_or_null

ADDED, REMOVED, CONTEXT = "+", "-", " "
NO_FILE = "/dev/null"

# Anchor to the start of the line with a lookbehind instead of ``^``: a literal prefix lets the regex engine
# skip ahead through the text.
_FILE_START = r"diff --git (?<![^\n]diff --git )"
_HUNK_START = r"@@ -(?<![^\n]@@ -)(?=\d+(?:,\d+)? \+\d+(?:,\d+)? @@)"

# File names may contain spaces and even " b/", so four patterns are tried to find the end of the source name.
_QUOTED_SOURCE = r'^("(?:[^"\\\n]++|\\.)*+")'
_SOURCE_EQUALS_TARGET = r'(?d)^("?a/(.*)) "?b/\2(?:\n|\z)'
_SOURCE_OF_RENAME = r'(?d)^(a/(.*)) "?b/(?s:.*?)\n(?:rename|copy) from \2\n'
_SOURCE_BEFORE_FIRST_TARGET = r'(?d)^(.*? (?="?b/)|\S*)'

_MAX_SUBSTRING_LENGTH = 1 << 30

# Email date format, e.g. "Tue, 5 Mar 2019 14:03:09 -0800", and its month abbreviations.
_MAIL_DATE = r"^\s*[A-Za-z]{3}, (\d\d? [A-Za-z]{3} \d{4} \d\d:\d\d:[0-5]\d [+-](?:[01]\d|2[0-3])[0-5]\d)\s*\z"
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def commit_subject(patch: Column | str) -> Column:
    """Extract the first non-empty ``Subject:`` value of a patch email verbatim, defaulting to ``unknown``."""
    return coalesce(
        regexp_extract_or_null(patch, r"(?md)^Subject: (.+)"), lit("unknown")
    )


def file_sections(diff: Column | str) -> Column:
    """Split a diff into one array of sections per file, ignoring any text before the first file."""
    files = F.slice(split(diff, _FILE_START), 2, _MAX_SUBSTRING_LENGTH)
    return transform(files, lambda file: split(file, _HUNK_START))


def hunk_sections(sections: Column | str) -> Column:
    """Return a file's sections, excluding its header."""
    return F.slice(sections, 2, _MAX_SUBSTRING_LENGTH)


def raw_source_name(header: Column) -> Column:
    """Extract the source file name from the ``diff --git`` line verbatim."""
    return coalesce(
        regexp_extract_or_null(header, _QUOTED_SOURCE),
        regexp_extract_or_null(header, _SOURCE_EQUALS_TARGET),
        regexp_extract_or_null(header, _SOURCE_OF_RENAME),
        regexp_replace(
            regexp_extract(header, _SOURCE_BEFORE_FIRST_TARGET, 1), r" \z", ""
        ),
    )


def raw_target_name(header: Column, source_name: Column) -> Column:
    """Extract the target file name, i.e. the rest of the ``diff --git`` line after the source name."""
    return substr(substring_index(header, "\n", 1), length(source_name) + 2)


def unquote_name(name: Column) -> Column:
    """Decode the C-style quoting that git applies to file names with special characters."""

    def to_hex(token: Column) -> Column:
        escaped = substr(token, lit(2))
        return (
            when(token.rlike(r"^\\[0-7]{3}"), lpad(conv(escaped, 8, 16), 2, "0"))
            .when(
                token.startswith("\\"),
                F.hex(translate(escaped, "abtnvfr", "\a\b\t\n\v\f\r")),
            )
            .otherwise(F.hex(token))
        )

    tokens = regexp_extract_all(name, lit(r'\\[0-7]{3}|\\.|[^\\"]+'), 0)
    decoded = make_valid_utf8(
        unhex(array_join(transform(tokens, to_hex), "")).cast("string")
    )
    return when(name.startswith('"'), decoded).otherwise(name)


def strip_side_prefix(name: Column | str) -> Column:
    """Strip the ``a/`` or ``b/`` prefix from a source or target file name."""
    return regexp_replace(name, "^[ab]/", "")


def has_line_with_prefix(header: Column, prefix: str) -> Column:
    """Return whether any line after the first starts with ``prefix``."""
    return header.contains("\n" + prefix)


def extended_header(header: Column) -> Column:
    """Return a file's header starting at ``diff --git``, without the trailing ``---`` and ``+++`` lines."""
    return concat(
        lit("diff --git "), regexp_replace(header, r"(?d)\n--- .*\n\+\+\+ .*\n\z", "\n")
    )


def side_timestamp(header: Column, marker: str) -> Column:
    """Extract the timestamp after the file name on the ``---`` or ``+++`` line. Git itself does not write one."""
    return regexp_extract_or_null(header, rf"(?d)\n[{marker}]{{3}} [^\t\n]*\t(.+)")


def side_range(hunk: Column, marker: str) -> tuple[Column, Column]:
    """Parse the start line and length of the ``REMOVED`` or ``ADDED`` side from a hunk header."""
    ranges = substring_index(hunk, " @@", 1)
    side = substring_index(ranges, " +", 1 if marker == REMOVED else -1)
    length_or_one = substring_index(
        substring_index(concat(side, lit(",1")), ",", 2), ",", -1
    )
    return substring_index(side, ",", 1).try_cast("int"), length_or_one.try_cast("int")


def section_header(hunk: Column) -> Column:
    """Extract the text after the closing ``@@``, usually the enclosing function."""
    return regexp_extract(substring_index(hunk, "\n", 1), r"(?d) @@ ?(.*)", 1)


def hunk_body(hunk: Column) -> Column:
    """Return the hunk text after the header line."""
    return substr(hunk, length(substring_index(hunk, "\n", 1)) + 2)


def line_count(body: Column) -> Column:
    """Count the lines in a string, including a final line with no trailing newline."""
    newline_count = octet_length(body) - octet_length(replace(body, lit("\n")))
    return newline_count + ((body != "") & ~body.endswith("\n")).cast("int")


def marked_line_count(hunk: Column, marker: str) -> Column:
    """Count the lines in a hunk body that start with ``marker``."""
    return octet_length(hunk) - octet_length(
        replace(hunk, lit("\n" + marker), lit("\n"))
    )


def lengths_match(hunk: Column) -> Column:
    """Return whether the body's source and target line counts match those declared in the hunk header."""
    context_count = marked_line_count(hunk, CONTEXT)
    source_matches, target_matches = (
        side_range(hunk, marker)[1].eqNullSafe(
            context_count + marked_line_count(hunk, marker)
        )
        for marker in (REMOVED, ADDED)
    )
    return source_matches & target_matches


def body_lines(body: Column, *markers: str, keep_marker: bool = False) -> Column:
    """Extract the lines that start with one of ``markers``, preserving order and line endings."""
    marker_class = "".join("\\" + marker for marker in markers)
    return regexp_extract_all(
        body, lit(rf"(?md)^[{marker_class}](.*\n?)"), 0 if keep_marker else 1
    )


def mail_date(patch: Column | str) -> Column:
    """Parse the first ``Date:`` header of a patch email as a timestamp, or return null if it is missing or invalid."""
    headers = substring_index(concat(lit("\n"), patch), "\n\n", 1)
    raw_date = regexp_extract_or_null(
        regexp_extract_or_null(headers, r"(?d)\nDate: (.*)"), _MAIL_DATE
    )

    def build_timestamp(parts: Column) -> Column:
        day, _, year, hour, minute, second, offset = (
            parts[index].try_cast("int") for index in range(7)
        )
        month = array_position(lit(_MONTHS), parts[1]).cast("int")
        local_ts = try_make_timestamp(
            year, month, day, hour, minute, second, lit("UTC")
        )
        return timestamp_seconds(
            unix_seconds(local_ts) - 36 * (offset - offset % 100) - 60 * (offset % 100)
        )

    return let(split(raw_date, "[ :]"), build_timestamp)
