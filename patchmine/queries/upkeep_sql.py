"""DuckDB SQL equivalents of the ``upkeep`` queries."""

from patchmine.queries.commits_sql import DIFF_CTES
from patchmine.queries.records_sql import (
    CURRENT_TREE_CTES,
    CVE_CTES,
    IS_CVE_FILE,
    iso_timestamp_sql,
)
from patchmine.schemas import CORE_TABLES
from patchmine.sources.tables import STORED_INPUTS

_LIST_ITEM_PATTERN = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""


def _parse_list_sql(column: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({column}, '(?s)\[({_LIST_ITEM_PATTERN}(, {_LIST_ITEM_PATTERN})*)?\]') THEN [
        regexp_replace(item[2:-2], '(?s)\\(.)', '\1', 'g')
        FOR item IN regexp_extract_all({column}, '(?s){_LIST_ITEM_PATTERN}')
    ] END"""


IMPORT_TEXT_TABLE_SQL = rf"""
WITH given AS (SELECT cve_id, nullif(nullif(COLUMNS(* EXCLUDE cve_id), 'None'), 'nan') FROM flat_cve),
typed AS (
    SELECT cve_id, state, {iso_timestamp_sql("date_published")} AS date_published, meta_title,
        {_parse_list_sql("reference_urls")} AS reference_urls,
        {_parse_list_sql("problem_types")} AS problem_types,
        {_parse_list_sql("impacts")} AS impacts,
        CASE WHEN regexp_full_match(base_score, '-?\d+(\.\d+)?') THEN base_score::DOUBLE END AS base_score,
        CASE WHEN regexp_full_match(serial_no, '-?\d+(\.0)?') THEN serial_no::INT END AS serial_no,
        list_count([given.date_published, given.reference_urls, given.problem_types, given.impacts,
            given.base_score, given.serial_no]) AS offered
    FROM given
)
SELECT * EXCLUDE (offered),
    (offered - list_count([epoch(date_published), len(reference_urls), len(problem_types), len(impacts),
        base_score, serial_no]))::INT AS bad_values
FROM typed"""

UNION_CVE_BATCHES_SQL = f"""
SELECT 'stored' AS batch, * FROM stored_cve
UNION ALL BY NAME SELECT 'flat' AS batch, * EXCLUDE (bad_values) FROM ({IMPORT_TEXT_TABLE_SQL})"""

TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        (SELECT count(*)::INT FROM (DESCRIBE {table})) AS column_count FROM {table}"""
    for name, table in zip(CORE_TABLES, STORED_INPUTS)
)

DROP_EMPTY_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name, filled, filled > 0 AS kept
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE filled)"""
    for table in STORED_INPUTS
)

AUDIT_STORE_SQL = """
SELECT 'cve_without_link' AS check_name, count(*) AS violations
FROM stored_cve ANTI JOIN stored_repository USING (cve_id)
UNION ALL SELECT 'link_without_cve', count(*) FROM stored_repository ANTI JOIN stored_cve USING (cve_id)
UNION ALL SELECT 'repeated_link', count(*)
FROM (FROM stored_repository QUALIFY row_number() OVER (PARTITION BY cve_id, commit_hash) > 1)
UNION ALL SELECT 'link_without_file', count(*) FROM stored_repository ANTI JOIN stored_patches USING (url)
UNION ALL SELECT 'file_without_link', count(*) FROM stored_patches ANTI JOIN stored_repository USING (url)
UNION ALL SELECT 'repeated_file', count(*)
FROM (FROM stored_patches QUALIFY row_number() OVER (PARTITION BY url, file_pos) > 1)
UNION ALL SELECT 'hunk_without_file', count(*) FROM stored_hunks ANTI JOIN stored_patches USING (file_id)
UNION ALL SELECT 'hunk_lengths_disagree', count(*) FROM stored_hunks
WHERE (source_length - len(removed_lines) = target_length - len(added_lines)) IS NOT TRUE"""

COMPACT_STORE_SQL = """
WITH kept_links AS (
    FROM stored_repository SEMI JOIN stored_cve USING (cve_id)
    QUALIFY row_number() OVER (
        PARTITION BY cve_id, commit_hash ORDER BY ref_pos, reference_url, url, repo, vcs) = 1
)
SELECT file_id, url, file_pos, file_path,
    (SELECT count(*) FROM kept_links WHERE kept_links.url = file.url) AS links,
    (SELECT count(*) FROM stored_hunks WHERE stored_hunks.file_id = file.file_id) AS hunks
FROM stored_patches file SEMI JOIN kept_links USING (url)
QUALIFY row_number() OVER (PARTITION BY url, file_pos ORDER BY file_id) = 1"""

UPSERT_CVES_SQL = f"""
WITH tree AS (FROM cve_changes WHERE change_type <> 'deleted' AND {IS_CVE_FILE}), {CVE_CTES}
SELECT cve_id, state, date_updated, meta_title, reference_urls, problem_types,
    CASE WHEN cve_id IN (SELECT cve_id FROM stored_cve) THEN 'updated' ELSE 'inserted' END AS action
FROM cve QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY seq DESC) = 1
UNION ALL
SELECT cve_id, state, date_updated, meta_title, reference_urls, problem_types, 'kept'
FROM stored_cve ANTI JOIN cve USING (cve_id)"""

EXPORT_TEXT_TABLE_SQL = """
SELECT file_id, hunk_pos::VARCHAR AS hunk_pos, file_path, hunk_length::VARCHAR AS hunk_length, section_header,
    to_json(added_lines)::VARCHAR AS added_lines, to_json(removed_lines)::VARCHAR AS removed_lines,
    code_before, code_after
FROM stored_hunks"""

WITHDRAW_CVES_SQL = f"""
WITH {CURRENT_TREE_CTES}, {CVE_CTES},
ids AS (
    SELECT cve_id FROM stored_cve WHERE state = 'REJECTED'
    UNION SELECT cve_id FROM documents WHERE state = 'REJECTED' AND cve_id IS NOT NULL
),
links AS (FROM stored_repository ANTI JOIN ids USING (cve_id)),
files AS (
    SELECT DISTINCT cve_id, file_id FROM stored_repository JOIN stored_patches USING (url) SEMI JOIN links USING (url)
)
SELECT cve_id, cve_id IN (FROM ids) AS withdrawn,
    cve_id IN (SELECT cve_id FROM stored_cve EXCEPT FROM ids) AS has_record,
    (SELECT count(*) FROM links WHERE cve_id = known.cve_id) AS links,
    (SELECT count(*) FROM files WHERE cve_id = known.cve_id) AS files,
    (SELECT count(*) FROM files JOIN stored_hunks USING (file_id) WHERE cve_id = known.cve_id) AS hunks
FROM (SELECT cve_id FROM stored_cve UNION SELECT cve_id FROM stored_repository) known"""

EXPORT_COMMIT_DIFFS_SQL = f"""
WITH first_copies AS (
    FROM stored_patches QUALIFY row_number() OVER (PARTITION BY url, file_pos ORDER BY file_id) = 1
),
file_texts AS (
    SELECT url, file_pos, message, list(hunk_pos ORDER BY hunk_pos) FILTER (hunk_pos IS NOT NULL) AS places,
        CASE WHEN count(hunk_pos) = 0 THEN [patch_info]
            ELSE [patch_info, '--- ', source_file, chr(10), '+++ ', target_file, chr(10)]
                || list(hunk ORDER BY hunk_pos)
        END AS pieces
    FROM first_copies LEFT JOIN stored_hunks USING (file_id)
    GROUP BY url, file_pos, message, patch_info, source_file, target_file
),
commit_text AS MATERIALIZED (
    SELECT url, first(message ORDER BY file_pos) AS message,
        string_agg(coalesce(array_to_string(pieces, ''), ''), '' ORDER BY file_pos) AS diff,
        bool_or(list_count(pieces) < len(pieces) OR coalesce(places <> range(len(places)), false))
            OR list(file_pos ORDER BY file_pos) <> range(count(*)) AS has_gaps
    FROM file_texts GROUP BY url
),
{DIFF_CTES},
citing AS (SELECT url, list(DISTINCT cve_id ORDER BY cve_id) AS cve_ids FROM stored_repository GROUP BY url)
SELECT url, coalesce(cve_ids, []) AS cve_ids, message, diff, status, has_gaps
FROM commit_text JOIN verdicts USING (url) LEFT JOIN citing USING (url)"""
