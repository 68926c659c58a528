"""DuckDB reference SQL for the ``collection`` queries. Incremental refreshes are expressed as full rebuilds."""

from patchmine.queries.commits_sql import VALIDATE_DIFFS_SQL
from patchmine.queries.fixes_sql import CITED_HUNK_CTES
from patchmine.queries.links_sql import CURRENT_LINK_CTES, LINK_CTES
from patchmine.queries.records_sql import (
    CHANGED_TREE_CTES,
    CURRENT_TREE_CTES,
    CVE_CTES,
    IS_CVE_FILE,
    id_year_sql,
)

# CTEs that derive ``sized_links`` and ``cve_totals`` from ``tree``.
COLLECTION_CTES = f"""
{CVE_CTES}, {LINK_CTES},
sized_links AS (
    SELECT links.*, coalesce(status, 'not_fetched') AS status,
        CASE WHEN status = 'ok' THEN files ELSE 0 END AS files,
        CASE WHEN status = 'ok' THEN hunks ELSE 0 END AS hunks
    FROM links LEFT JOIN ({VALIDATE_DIFFS_SQL}) USING (url)
),
cve_totals AS (
    SELECT path, cve_id, date_updated, count(url) AS links, count(*) FILTER (sized_links.files > 0) AS commits,
        coalesce(sum(files), 0)::BIGINT AS files, coalesce(sum(hunks), 0)::BIGINT AS hunks
    FROM cve LEFT JOIN sized_links USING (cve_id) GROUP BY ALL
)"""

COLLECT_FULL_SQL = f"WITH {CURRENT_TREE_CTES}, {COLLECTION_CTES} FROM cve_totals"

COLLECT_INCREMENTAL_SQL = f"""
SELECT later.* EXCLUDE (content),
    CASE WHEN earlier.path IS NULL THEN 'inserted' WHEN earlier.content <> later.content THEN 'updated'
        ELSE 'kept'
    END AS action
FROM (
    WITH tree AS (FROM raw_cve WHERE {IS_CVE_FILE} UNION ALL FROM raw_cve_prev WHERE NOT ({IS_CVE_FILE})),
    {COLLECTION_CTES}
    FROM cve_totals JOIN tree USING (path)
) later
LEFT JOIN (WITH tree AS (FROM raw_cve_prev), {CVE_CTES} FROM cve) earlier ON earlier.path = later.path"""

REFRESH_FROM_CHANGES_SQL = f"""
WITH {CHANGED_TREE_CTES}, {COLLECTION_CTES}
SELECT url, count(*) AS links, files, hunks, min(cve_id) AS first_cve_id FROM sized_links GROUP BY ALL"""

RECONCILE_STORE_SQL = f"""
WITH {CURRENT_TREE_CTES}, {COLLECTION_CTES}
SELECT url, count(*) AS links, files, hunks, min(cve_id) AS first_cve_id FROM sized_links GROUP BY ALL"""

SNAPSHOT_CHANGES_SQL = f"""
SELECT path,
    CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'deleted' ELSE 'modified'
    END AS change_type,
    later.content, {IS_CVE_FILE} AS is_cve_file
FROM raw_cve_prev earlier FULL JOIN raw_cve later USING (path)
WHERE earlier.content IS DISTINCT FROM later.content"""

CHANGED_CVE_FILES_SQL = f"""
SELECT path, seq, change_type, content, count(DISTINCT seq) OVER (PARTITION BY path) AS versions
FROM cve_changes WHERE {IS_CVE_FILE}
QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1"""

# Handles only UTF-8 and Latin-1, since other charsets cannot be decoded in SQL.
FETCH_COMMIT_TEXT_SQL = f"""
WITH {CURRENT_LINK_CTES},
answers AS (
    SELECT request_url,
        CASE lower(coalesce(charset, 'utf-8'))
            WHEN 'utf-8' THEN try(decode(body))
            WHEN 'iso-8859-1' THEN array_to_string(
                [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(body), '..')], '')
        END AS text
    FROM http_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY request_url ORDER BY fetched_at, response_id) = 1
)
SELECT url, diffs.text AS diff, patches.text AS patch,
    CASE WHEN diff IS NULL AND patch IS NULL THEN 'both' WHEN diff IS NULL THEN 'diff'
        WHEN patch IS NULL THEN 'patch'
    END AS error
FROM (SELECT url FROM links EXCEPT SELECT url FROM commit_text)
LEFT JOIN answers diffs ON diffs.request_url = url || '.diff'
LEFT JOIN answers patches ON patches.request_url = url || '.patch'"""

COLLECTION_REJECTS_SQL = f"""
WITH {CURRENT_TREE_CTES}, {COLLECTION_CTES}
SELECT 'record' AS stage, path AS item, status AS reason
FROM documents WHERE gated AND status IN ('malformed', 'no_cna')
UNION SELECT 'diff', url, status FROM sized_links WHERE status <> 'ok'"""

COLLECTION_FUNNEL_SQL = f"""
WITH {CURRENT_TREE_CTES}, {COLLECTION_CTES}
SELECT {id_year_sql("cve_id")} AS id_year,
    count(DISTINCT cve_id) AS records,
    count(DISTINCT cve_id) FILTER (documents.gated) AS gated,
    count(DISTINCT cve_id) FILTER (url IS NOT NULL) AS linked,
    count(DISTINCT cve_id) FILTER (sized_links.status = 'ok') AS parsed,
    count(DISTINCT cve_id) FILTER (hunks > 0) AS with_hunks
FROM documents LEFT JOIN sized_links USING (cve_id)
WHERE documents.status = 'ok' AND id_year IS NOT NULL
GROUP BY id_year"""

FIX_LEAD_TIMES_SQL = rf"""
WITH {CURRENT_LINK_CTES},
dates AS (
    SELECT url, regexp_extract(split_part(chr(10) || patch, chr(10) || chr(10), 1), '\nDate: ([^\n]*)', 1) AS line,
        try_strptime(regexp_extract(line, '^\s*\w{{3}}, (\d\d? \w{{3}} \d{{4}} [\d:]{{8}} [+-]\d{{4}})\s*$', 1),
            '%-d %b %Y %H:%M:%S %z') AS written
    FROM commit_text
),
published AS (SELECT cve_id, first(date_published ORDER BY path) AS date_published FROM cve GROUP BY cve_id)
SELECT cve_id, date_published, count(*) AS commits, count(written) AS dated_commits, min(written) AS first_fix,
    max(written) AS last_fix, (epoch_us(date_published) - epoch_us(max(written))) / 86400e6 AS lead_days
FROM (SELECT DISTINCT cve_id, url FROM links) LEFT JOIN dates USING (url) JOIN published USING (cve_id)
GROUP BY cve_id, date_published"""

MERGE_STORES_SQL = f"""
WITH {CURRENT_TREE_CTES}, {COLLECTION_CTES}, {CITED_HUNK_CTES},
old_links AS (
    FROM stored_repository SEMI JOIN stored_cve USING (cve_id)
    QUALIFY row_number() OVER (PARTITION BY cve_id, commit_hash ORDER BY ref_pos, reference_url, url, repo, vcs) = 1
),
new_sizes AS (SELECT DISTINCT url, files, hunks FROM sized_links WHERE files > 0),
sizes AS (
    FROM new_sizes UNION ALL
    SELECT url, count(DISTINCT file_id), count(hunk_pos) FROM counted_files LEFT JOIN stored_hunks USING (file_id)
    WHERE url IN (SELECT url FROM old_links EXCEPT SELECT url FROM new_sizes) GROUP BY url
),
origins AS (
    SELECT DISTINCT cve_id,
        CASE WHEN stored_cve.cve_id IS NULL THEN 'new' WHEN cve.cve_id IS NULL THEN 'old' ELSE 'both' END AS found_in
    FROM cve FULL JOIN stored_cve USING (cve_id)
),
merged_links AS (SELECT cve_id, url FROM links UNION ALL SELECT cve_id, url FROM old_links ANTI JOIN cve USING (cve_id))
SELECT cve_id, found_in, count(url) AS links, count(sizes.files) AS commits,
    coalesce(sum(sizes.files) FILTER (copy = 1), 0)::BIGINT AS files,
    coalesce(sum(sizes.hunks) FILTER (copy = 1), 0)::BIGINT AS hunks
FROM origins
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY cve_id, url) AS copy FROM merged_links) USING (cve_id)
LEFT JOIN sizes USING (url) GROUP BY cve_id, found_in"""
