"""DuckDB reference SQL for the ``commits`` queries. Diffs are parsed line by line with window functions."""

from patchmine.functions.languages import LANGUAGE_BY_EXTENSION

_LANGUAGE_ROWS = ", ".join(
    f"('{suffix}', '{label}')" for suffix, label in LANGUAGE_BY_EXTENSION.items()
)

COMMIT_MESSAGES_SQL = r"""
SELECT url, coalesce(nullif(regexp_extract(patch, '(?m)^Subject: ([^\n]+)', 1), ''), 'unknown') AS message
FROM commit_text"""

# CTEs that derive ``verdicts``, ``files``, ``hunks`` and ``body_lines`` from ``commit_text``.
DIFF_CTES = rf"""
text_lines AS (
    SELECT url, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT url, regexp_extract_all(diff, '[^\n]*\n|[^\n]+') AS lines FROM commit_text)
),
file_lines AS (
    SELECT *,
        starts_with(line, 'diff --git ') AS opens_file,
        regexp_matches(line, '^@@ -\d+(,\d+)? \+\d+(,\d+)? @@') AS opens_hunk,
        (sum(opens_file::INT) OVER (PARTITION BY url ORDER BY line_no) - 1)::INT AS file_pos
    FROM text_lines QUALIFY file_pos >= 0
),
hunk_lines AS MATERIALIZED (
    SELECT *, line[1] AS marker,
        (sum(opens_hunk::INT) OVER (PARTITION BY url, file_pos ORDER BY line_no) - 1)::INT AS hunk_pos
    FROM file_lines
),
hunk_texts AS (
    SELECT url, file_pos, hunk_pos, list(line ORDER BY line_no)[2:] AS body,
        regexp_extract(arg_min(line, line_no), '^@@ -(\d+),?(\d*) \+(\d+),?(\d*) @@ ?([^\n]*)',
            ['a', 'b', 'c', 'd', 'text']) AS head
    FROM hunk_lines WHERE hunk_pos >= 0 GROUP BY ALL
),
all_hunks AS (
    SELECT url, file_pos, hunk_pos,
        head.a::INT AS source_start, coalesce(try_cast(head.b AS INT), 1) AS source_length,
        head.c::INT AS target_start, coalesce(try_cast(head.d AS INT), 1) AS target_length,
        head.text AS section_header,
        concat(printf('@@ -%d,%d +%d,%d @@', source_start, source_length, target_start, target_length),
            ' ' || nullif(section_header, ''), chr(10), array_to_string(body, '')) AS hunk,
        len(body)::INT AS hunk_length,
        [line[2:] FOR line IN body IF line[1] = '+'] AS added_lines,
        [line[2:] FOR line IN body IF line[1] = '-'] AS removed_lines,
        [line FOR line IN body IF line[1] IN (' ', '-')] AS source_marked,
        [line FOR line IN body IF line[1] IN (' ', '+')] AS target_marked,
        [line[2:] FOR line IN source_marked] AS source_lines,
        [line[2:] FOR line IN target_marked] AS target_lines
    FROM hunk_texts
),
verdicts AS (
    SELECT url,
        CASE
            WHEN diff IS NULL THEN 'missing'
            WHEN starts.files IS NULL THEN 'no_file'
            WHEN url IN (
                SELECT url FROM all_hunks
                WHERE len(source_lines) <> source_length OR len(target_lines) <> target_length
            ) THEN 'count_mismatch'
            ELSE 'ok'
        END AS status,
        coalesce(starts.files, 0)::BIGINT AS files, coalesce(starts.hunks, 0)::BIGINT AS hunks
    FROM commit_text LEFT JOIN (
        SELECT url, count_if(opens_file) AS files, count_if(opens_hunk) AS hunks FROM hunk_lines GROUP BY url
    ) starts USING (url)
),
parsed AS (SELECT url FROM verdicts WHERE status = 'ok'),
headers AS (
    SELECT url, file_pos,
        regexp_extract(arg_min(line, line_no), '^diff --git (a/.*?) (b/.*)', ['source', 'target']) AS name,
        bool_or(starts_with(line, 'new file mode')) AS created,
        bool_or(starts_with(line, 'deleted file mode')) AS deleted,
        bool_or(starts_with(line, 'Binary files ') OR starts_with(line, 'GIT binary patch')) AS is_binary_file
    FROM hunk_lines SEMI JOIN parsed USING (url) WHERE hunk_pos < 0 GROUP BY ALL
),
named_files AS (
    SELECT *,
        sha256(file_pos || ' ' || url)[:16] AS file_id,
        (CASE WHEN deleted THEN name.source ELSE name.target END)[3:] AS file_path,
        CASE WHEN created THEN '/dev/null' ELSE name.source END AS source_file,
        CASE WHEN deleted THEN '/dev/null' ELSE name.target END AS target_file,
        lower(string_split(file_path, '.')[-1]) AS extension
    FROM headers
),
files AS (
    SELECT named_files.*, coalesce(label, 'Unknown') AS programming_language
    FROM named_files LEFT JOIN (VALUES {_LANGUAGE_ROWS}) languages(extension, label) USING (extension)
),
hunks AS (
    SELECT all_hunks.*, file_id, file_path, programming_language FROM all_hunks JOIN files USING (url, file_pos)
),
body_lines AS (FROM hunk_lines SEMI JOIN parsed USING (url) WHERE hunk_pos >= 0 AND NOT opens_hunk)"""

VALIDATE_DIFFS_SQL = f"WITH {DIFF_CTES} FROM verdicts"

BUILD_PATCH_COLLECTION_SQL = f"""
WITH {DIFF_CTES}
SELECT url, file_pos, file_id, file_path, source_file, target_file, is_binary_file, programming_language,
    message
FROM files JOIN ({COMMIT_MESSAGES_SQL}) USING (url)"""

BUILD_HUNK_COLLECTION_SQL = f"""
WITH {DIFF_CTES}
SELECT url, file_pos, hunk_pos, file_id, file_path, programming_language, source_start, source_length,
    target_start, target_length, section_header, hunk, hunk_length, added_lines, removed_lines,
    concat(array_to_string(source_lines, '')) AS code_before,
    concat(array_to_string(target_lines, '')) AS code_after
FROM hunks"""

HUNK_SIDE_LINES_SQL = f"""
WITH {DIFF_CTES}
SELECT url, file_pos, hunk_pos, source_marked, target_marked, source_lines, target_lines FROM hunks"""

DIFF_LINES_SQL = f"""
WITH {DIFF_CTES}
SELECT url, file_pos, hunk_pos, (row_number() OVER so_far - 1)::INT AS line_pos,
    CASE marker WHEN '+' THEN 'added' WHEN '-' THEN 'removed' ELSE 'context' END AS kind,
    line[2:] AS line_text,
    CASE WHEN marker <> '+' THEN source_start + count_if(marker <> '+') OVER so_far - 1 END::INT AS source_line,
    CASE WHEN marker <> '-' THEN target_start + count_if(marker <> '-') OVER so_far - 1 END::INT AS target_line
FROM body_lines JOIN hunks USING (url, file_pos, hunk_pos)
WHERE marker IN ('+', '-', ' ')
WINDOW so_far AS (PARTITION BY url, file_pos, hunk_pos ORDER BY line_no)"""

FILE_LANGUAGES_SQL = f"""
WITH {DIFF_CTES} SELECT file_path, extension, programming_language, count(*) AS files FROM files GROUP BY ALL"""

COMMIT_CHANGE_SIZES_SQL = f"""
WITH {DIFF_CTES},
per_language AS (
    SELECT url, programming_language, count(*) AS hunks, sum(len(added_lines)) AS added,
        sum(len(removed_lines)) AS removed
    FROM hunks GROUP BY ALL
),
code AS (
    SELECT url, sum(hunks) AS hunks, sum(added) AS added, sum(removed) AS removed,
        first(programming_language ORDER BY added + removed DESC, programming_language) AS main_language
    FROM per_language GROUP BY url
),
kinds AS (
    SELECT url, count(*) AS files, count(*) FILTER (created) AS created, count(*) FILTER (deleted) AS deleted,
        count(*) FILTER (NOT files.created AND NOT files.deleted AND name.source[3:] <> file_path) AS renamed,
        count(*) FILTER (is_binary_file) AS binary_files
    FROM files GROUP BY url
)
SELECT kinds.*, coalesce(hunks, 0)::BIGINT AS hunks, coalesce(added, 0)::BIGINT AS lines_added,
    coalesce(removed, 0)::BIGINT AS lines_removed, main_language
FROM kinds LEFT JOIN code USING (url)"""
