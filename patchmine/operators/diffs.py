"""Parse commit texts (``url``, ``diff``, ``patch``) into files, hunks and lines.

Each diff is validated and split within its own row, so none of these transformations shuffle source code.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    inline,
    lit,
    nullif,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from patchmine.functions import diff_text
from patchmine.functions.diff_text import ADDED, CONTEXT, NO_FILE, REMOVED
from patchmine.functions.identifiers import file_id
from patchmine.functions.languages import language
from patchmine.operators.frames import (
    ColumnSteps,
    with_pushdown_barrier,
    apply_column_steps,
)

HUNK_KEY = ("url", "file_pos", "hunk_pos")
SIDE_LINE_COLUMNS = ("source_marked", "target_marked", "source_lines", "target_lines")

PATCH_COLUMNS = (
    "url",
    "file_pos",
    "file_id",
    "file_path",
    "source_file",
    "target_file",
    "is_binary_file",
    "programming_language",
    "message",
    "patch_info",
    "source_timestamp",
    "target_timestamp",
)
HUNK_COLUMNS = (
    *HUNK_KEY,
    "file_id",
    "file_path",
    "programming_language",
    "source_start",
    "source_length",
    "target_start",
    "target_length",
    "section_header",
    "hunk",
    "hunk_length",
    "added_lines",
    "removed_lines",
    "code_before",
    "code_after",
    *SIDE_LINE_COLUMNS,
)


def extract_message_and_diff(commit_text: DataFrame) -> DataFrame:
    """Return ``url``, ``message`` and ``diff``. ``patch`` repeats the diff, so dropping it halves later shuffles."""
    if "message" in commit_text.columns:
        return commit_text
    return commit_text.select(
        "url", diff_text.commit_subject("patch").alias("message"), "diff"
    )


def validate_commits(commit_text: DataFrame) -> DataFrame:
    """Return each commit's ``url``, ``message``, validation ``status`` and diff split into ``file_sections``.

    The status is ``missing`` if there is no diff, ``no_file`` if the text is not a git diff, ``count_mismatch`` if a
    hunk's line counts do not match its header, as in a truncated download, and ``ok`` otherwise.
    """
    return with_diff_status(extract_message_and_diff(commit_text)).drop("diff")


def with_diff_status(commits: DataFrame) -> DataFrame:
    """Add ``file_sections`` and ``status`` (see ``validate_commits``) to any DataFrame with a ``diff`` column."""
    return with_pushdown_barrier(
        commits, file_sections=diff_text.file_sections("diff")
    ).withColumn("status", _diff_status())


def summarize_diff_validation(commits: DataFrame) -> DataFrame:
    """Return each commit's validation status with its file and hunk counts, including for invalid commits."""
    files = coalesce("file_sections", array())
    hunk_count = aggregate(files, lit(0), lambda acc, file: acc + array_size(file) - 1)
    return commits.select(
        "url",
        "status",
        array_size(files).cast("bigint").alias("files"),
        hunk_count.cast("bigint").alias("hunks"),
    )


def diff_rejects(commits: DataFrame) -> DataFrame:
    """Return a reject record for each commit whose ``status`` is not ``ok``."""
    return commits.filter("status != 'ok'").selectExpr(
        "'diff' AS stage", "url AS item", "status AS reason"
    )


def cited_diff_rejects(cited_urls: DataFrame, commits: DataFrame) -> DataFrame:
    """Return ``diff_rejects`` for distinct cited URLs, with reason ``not_fetched`` for those with no commit text."""
    statuses = cited_urls.join(commits.select("url", "status"), "url", "left")
    return diff_rejects(statuses.fillna({"status": "not_fetched"}))


def changed_files(
    commits: DataFrame, extra_languages: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode commits with status ``ok`` into one row per file, with ``PATCH_COLUMNS`` and ``hunk_sections``."""
    files = commits.filter("status = 'ok'").selectExpr(
        "url", "message", "posexplode(file_sections) AS (file_pos, sections)"
    )
    parsed_files = apply_column_steps(files, _file_steps()).withColumn(
        "programming_language", language("file_path", extra_languages)
    )
    return parsed_files.drop("sections", "source_name", "target_name")


def patch_rows(files: DataFrame) -> DataFrame:
    """Project changed files onto the patch table schema."""
    return files.select(*PATCH_COLUMNS)


def hunk_rows(files: DataFrame) -> DataFrame:
    """Explode changed files into hunk table rows, with offsets, changed lines and the code before and after."""
    return apply_column_steps(_explode_hunks(files), _hunk_steps()).select(
        *HUNK_COLUMNS
    )


def explode_diff_lines(files: DataFrame) -> DataFrame:
    """Return one row per added, removed or context line, with its source and target line numbers.

    Numbering each side separately and zipping the context lines back together takes linear time within the
    hunk's row. A running count would need a window function, which would shuffle every line.
    """
    return apply_column_steps(_explode_hunks(files), _numbering_steps()).select(
        *HUNK_KEY, inline(_numbered_lines())
    )


def _explode_hunks(files: DataFrame) -> DataFrame:
    hunks = files.selectExpr("*", "posexplode(hunk_sections) AS (hunk_pos, section)")
    return hunks.withColumns(_hunk_header_columns())


@cache
def _diff_status() -> Column:
    files = col("file_sections")
    counts_match = forall(
        files,
        lambda file: forall(diff_text.hunk_sections(file), diff_text.lengths_match),
    )
    return (
        when(files.isNull(), "missing")
        .when(array_size(files) == 0, "no_file")
        .when(~counts_match, "count_mismatch")
        .otherwise("ok")
    )


@cache
def _file_steps() -> ColumnSteps:
    header = col("sections")[0]
    source_name = col("source_name")
    target_name = col("target_name")
    is_created, is_deleted = (
        diff_text.has_line_with_prefix(header, f"{kind} file mode")
        for kind in ("new", "deleted")
    )
    is_binary = diff_text.has_line_with_prefix(
        header, "Binary files "
    ) | diff_text.has_line_with_prefix(header, "GIT binary patch")
    prefixed_path = when(is_deleted, col("source_file")).otherwise(col("target_file"))
    return (
        {"source_name": diff_text.raw_source_name(header)},
        {"target_name": diff_text.raw_target_name(header, source_name)},
        {
            "source_file": when(is_created, NO_FILE).otherwise(
                diff_text.unquote_name(source_name)
            ),
            "target_file": when(is_deleted, NO_FILE).otherwise(
                diff_text.unquote_name(target_name)
            ),
        },
        {
            "file_id": file_id("url", "file_pos"),
            "file_path": diff_text.strip_side_prefix(prefixed_path),
            "is_binary_file": is_binary,
            "patch_info": diff_text.extended_header(header),
            "source_timestamp": diff_text.side_timestamp(header, REMOVED),
            "target_timestamp": diff_text.side_timestamp(header, ADDED),
            "hunk_sections": diff_text.hunk_sections("sections"),
        },
    )


@cache
def _hunk_header_columns() -> dict[str, Column]:
    section = col("section")
    source_start, source_length = diff_text.side_range(section, REMOVED)
    target_start, target_length = diff_text.side_range(section, ADDED)
    return {
        "source_start": source_start,
        "source_length": source_length,
        "target_start": target_start,
        "target_length": target_length,
        "section_header": diff_text.section_header(section),
        "body": diff_text.hunk_body(section),
    }


@cache
def _hunk_steps() -> ColumnSteps:
    body = col("body")
    header = concat_ws(
        " ",
        concat(lit("@@ -"), concat_ws(",", "source_start", "source_length")),
        concat(lit("+"), concat_ws(",", "target_start", "target_length")),
        lit("@@"),
        nullif("section_header", lit("")),
    )
    return (
        {
            "source_lines": diff_text.body_lines(body, CONTEXT, REMOVED),
            "target_lines": diff_text.body_lines(body, CONTEXT, ADDED),
        },
        {
            "hunk": concat_ws("\n", header, body),
            "hunk_length": diff_text.line_count(body),
            "added_lines": diff_text.body_lines(body, ADDED),
            "removed_lines": diff_text.body_lines(body, REMOVED),
            "code_before": concat_ws("", "source_lines"),
            "code_after": concat_ws("", "target_lines"),
            "source_marked": diff_text.body_lines(
                body, CONTEXT, REMOVED, keep_marker=True
            ),
            "target_marked": diff_text.body_lines(
                body, CONTEXT, ADDED, keep_marker=True
            ),
        },
    )


@cache
def _numbering_steps() -> ColumnSteps:
    def parse_line(line: Column, index: Column) -> Column:
        marker = substring(line, 1, 1)
        text = substr(line, lit(2))
        return struct(
            index.alias("line_pos"), marker.alias("marker"), text.alias("text")
        )

    def number_lines(marker: str, start_col: str) -> Column:
        side_lines = F.filter(
            "lines", lambda line: line["marker"].isin(CONTEXT, marker)
        )
        return transform(
            side_lines,
            lambda line, index: line.withField("number", col(start_col) + index),
        )

    lines = diff_text.body_lines(col("body"), CONTEXT, REMOVED, ADDED, keep_marker=True)
    return (
        {"lines": transform(lines, parse_line)},
        {
            "old": number_lines(REMOVED, "source_start"),
            "new": number_lines(ADDED, "target_start"),
        },
    )


@cache
def _numbered_lines() -> Column:
    def filter_by_marker(side: str, marker: str) -> Column:
        return F.filter(side, lambda line: line["marker"] == marker)

    def build_row(
        line: Column, kind: str, source_line: Column, target_line: Column
    ) -> Column:
        return struct(
            line["line_pos"].alias("line_pos"),
            lit(kind).alias("kind"),
            line["text"].alias("line_text"),
            source_line.alias("source_line"),
            target_line.alias("target_line"),
        )

    null_int = lit(None).cast("int")
    return concat(
        zip_with(
            filter_by_marker("old", CONTEXT),
            filter_by_marker("new", CONTEXT),
            lambda old, new: build_row(old, "context", old["number"], new["number"]),
        ),
        transform(
            filter_by_marker("old", REMOVED),
            lambda old: build_row(old, "removed", old["number"], null_int),
        ),
        transform(
            filter_by_marker("new", ADDED),
            lambda new: build_row(new, "added", null_int, new["number"]),
        ),
    )
