"""DuckDB reference SQL for the ``fixes`` queries, based on a direct join of links, files and hunks."""

from patchmine.queries.records_sql import METRIC_SCORES_WIDE_SQL, id_year_sql

CITED_HUNK_CTES = """
counted_files AS (
    FROM stored_patches QUALIFY row_number() OVER (PARTITION BY url, file_pos ORDER BY file_id) = 1
),
commit_hunks AS (
    SELECT url, file_pos, message, stored_hunks.* FROM counted_files JOIN stored_hunks USING (file_id)
),
citations AS (SELECT DISTINCT cve_id, url FROM stored_repository),
cited_hunks AS (FROM citations JOIN commit_hunks USING (url))"""

NAMED_WEAKNESSES_SQL = """
SELECT DISTINCT * FROM (SELECT cve_id, unnest(problem_types) AS cwe_id FROM stored_cve)
WHERE starts_with(cwe_id, 'CWE-')"""

FIX_PAIRS_SQL = """
SELECT file_id, hunk_pos, code_before, code_after FROM stored_hunks WHERE programming_language = 'C'"""

CVE_HUNKS_SQL = f"""
WITH {CITED_HUNK_CTES}
SELECT cve_id, url, file_id, file_pos, hunk_pos, file_path, programming_language, hunk_length, message
FROM cited_hunks"""

EXPORT_CVE_FIX_PAIRS_SQL = f"""
WITH {CITED_HUNK_CTES}
SELECT cve_id, file_id, hunk_pos, url, file_path, programming_language, message, problem_types,
    code_before, code_after
FROM cited_hunks LEFT JOIN stored_cve USING (cve_id)"""

CVE_FIX_SIZES_SQL = f"""
WITH {CITED_HUNK_CTES}
SELECT cve_id, count(DISTINCT url) AS commits, count(DISTINCT file_id) AS files, count(file_id) AS hunks,
    coalesce(sum(len(added_lines)), 0)::BIGINT AS lines_added,
    coalesce(sum(len(removed_lines)), 0)::BIGINT AS lines_removed,
    list_sort(list_distinct(list(programming_language))) AS languages
FROM stored_cve LEFT JOIN cited_hunks USING (cve_id) GROUP BY cve_id"""

FIX_SIZE_BY_SEVERITY_SQL = f"""
WITH sizes AS (SELECT cve_id, lines_added + lines_removed AS lines FROM ({CVE_FIX_SIZES_SQL}) WHERE hunks > 0)
SELECT coalesce(severity_v3_1, 'unrated') AS severity, count(*) AS cves, avg(lines) AS mean_lines,
    quantile_cont(lines, 0.5) AS median_lines, quantile_cont(lines, 0.95) AS p95_lines, max(lines) AS max_lines
FROM sizes JOIN ({METRIC_SCORES_WIDE_SQL}) USING (cve_id) GROUP BY ALL"""

CWE_LANGUAGE_MATRIX_SQL = f"""
WITH {CITED_HUNK_CTES}
SELECT cwe_id, programming_language, count(DISTINCT cve_id) AS cves, count(*) AS hunks,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY cwe_id) AS percent
FROM cited_hunks JOIN ({NAMED_WEAKNESSES_SQL}) USING (cve_id) GROUP BY cwe_id, programming_language"""

REPOSITORY_PROFILES_SQL = f"""
WITH {CITED_HUNK_CTES},
per_language AS (
    SELECT repo, programming_language, count(*) AS n
    FROM (SELECT DISTINCT repo, url FROM stored_repository) JOIN commit_hunks USING (url) GROUP BY ALL
),
code AS (
    SELECT repo, sum(n) AS total, first(programming_language ORDER BY n DESC, programming_language) AS main
    FROM per_language GROUP BY repo
)
SELECT repo, count(DISTINCT cve_id) AS cves, count(DISTINCT url) AS commits,
    min({id_year_sql("cve_id")}) AS first_year, max({id_year_sql("cve_id")}) AS last_year,
    coalesce(total, 0)::BIGINT AS hunks, main AS main_language
FROM stored_repository LEFT JOIN code USING (repo) GROUP BY ALL"""

MOST_FIXED_FILES_SQL = f"""
WITH {CITED_HUNK_CTES},
counts AS (
    SELECT repo, file_path, count(DISTINCT cve_id) AS cves, count(DISTINCT url) AS commits,
        count(DISTINCT (file_id, hunk_pos)) AS hunks
    FROM stored_repository JOIN commit_hunks USING (url) GROUP BY ALL
)
SELECT repo, row_number() OVER (PARTITION BY repo ORDER BY cves DESC, file_path)::INT AS rank, * EXCLUDE (repo)
FROM counts QUALIFY rank <= 10"""

MINE_FIX_PATTERNS_SQL = rf"""
WITH {CITED_HUNK_CTES},
calls AS (
    SELECT cwe_id, cve_id, url,
        regexp_extract_all(concat(array_to_string(removed_lines, ' ')), '(\w+)\(', 1) AS removed,
        regexp_extract_all(concat(array_to_string(added_lines, ' ')), '(\w+)\(', 1) AS added
    FROM cited_hunks JOIN ({NAMED_WEAKNESSES_SQL}) USING (cve_id)
    WHERE removed_lines IS NOT NULL AND added_lines IS NOT NULL
),
dropped AS (FROM calls, unnest(removed) AS found(old_call) WHERE NOT list_contains(added, old_call)),
totals AS (SELECT cwe_id, old_call, count(DISTINCT url) AS total FROM dropped GROUP BY ALL)
SELECT cwe_id, old_call, new_call, count(DISTINCT url) AS commits, count(DISTINCT cve_id) AS cves,
    count(DISTINCT url) / total AS confidence
FROM dropped JOIN totals USING (cwe_id, old_call), unnest(added) AS found(new_call)
WHERE NOT list_contains(removed, new_call)
GROUP BY cwe_id, old_call, new_call, total HAVING commits >= 3"""

EXTRACT_LANGUAGE_STORE_SQL = f"""
WITH {CITED_HUNK_CTES}
SELECT cve_id, cve_id IN (SELECT cve_id FROM stored_cve) AS has_record, count(DISTINCT url) AS commits,
    count(DISTINCT file_id) AS files, count(hunk_pos) AS hunks
FROM citations JOIN counted_files USING (url) LEFT JOIN stored_hunks USING (file_id)
WHERE counted_files.programming_language IN ('C', 'C++') GROUP BY cve_id"""
