"""Batch equivalents of the ``streams`` queries in DuckDB SQL."""

from patchmine.queries.collection_sql import COLLECTION_CTES
from patchmine.queries.commits_sql import DIFF_CTES
from patchmine.queries.links_sql import BUILD_REPOSITORY_TABLE_SQL, LINK_CTES
from patchmine.queries.records_sql import CHANGED_TREE_CTES, CVE_CTES, IS_CVE_FILE
from patchmine.queries.reports_sql import build_top_ten_sql, add_percent_sql

REFRESH_STREAM_SQL = f"""
WITH {CHANGED_TREE_CTES}, {COLLECTION_CTES}
SELECT cve_id, commit_hash, reference_url, ref_pos, files, hunks FROM sized_links"""

# Treat each change event as a separate file, named after its ``seq``.
STREAM_NEW_COMMIT_LINKS_SQL = f"""
FROM (
    WITH tree AS (
        SELECT DISTINCT seq || '.json' AS path, content, seq, changed_at
        FROM (FROM cve_changes WHERE change_type <> 'deleted' AND {IS_CVE_FILE})
    ), {CVE_CTES}, {LINK_CTES}
    SELECT cve_id, commit_hash, seq AS first_seq, url, changed_at
    FROM split_references JOIN tree USING (path) WHERE commit_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cve_id, commit_hash ORDER BY seq, ref_pos) = 1
) ANTI JOIN ({BUILD_REPOSITORY_TABLE_SQL}) USING (cve_id, commit_hash)"""

STREAM_TOP_REPOSITORIES_SQL = add_percent_sql(
    build_top_ten_sql(
        f"(WITH {CHANGED_TREE_CTES}, {CVE_CTES}, {LINK_CTES} FROM links)",
        "repo",
        "links",
    ),
    "links",
)

STREAM_CHANGE_ACTIVITY_SQL = f"""
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_day, change_type, count(DISTINCT seq) AS changes,
    count(DISTINCT seq) FILTER (pulled_at > changed_at + INTERVAL 24 HOURS) AS late_changes,
    max(seq) AS last_seq
FROM cve_changes WHERE {IS_CVE_FILE} GROUP BY ALL"""

STREAM_SPLIT_COMMITS_SQL = f"""
WITH {DIFF_CTES}
SELECT url, status, CASE WHEN status = 'ok' THEN verdicts.files ELSE 0 END AS files,
    count(hunk_pos) AS hunks, coalesce(sum(hunk_length), 0)::BIGINT AS body_lines
FROM verdicts LEFT JOIN hunks USING (url) GROUP BY ALL"""
