"""DuckDB reference SQL for the ``links`` queries."""

from patchmine.queries.records_sql import CURRENT_TREE_CTES, CVE_CTES
from patchmine.queries.upkeep_sql import IMPORT_TEXT_TABLE_SQL

# Reads ``cve`` (path, cve_id, reference_urls) and defines ``split_references`` and ``links``.
LINK_CTES = """
reference_items AS (
    SELECT path, cve_id, (generate_subscripts(reference_urls, 1) - 1)::INT AS ref_pos,
        unnest(reference_urls) AS reference_url
    FROM cve
),
split_references AS (
    SELECT *,
        regexp_extract(reference_url, '^[^?#]*') AS url,
        regexp_extract(url, '(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/]*)(.*)', ['scheme', 'host', 'rest']) AS part,
        string_split(regexp_replace(part['rest'], ';[^/]*$', ''), '/')[2:] AS segments,
        CASE
            WHEN contains(part['host'], 'github.com') THEN 'GitHub'
            WHEN contains(part['host'], 'gitlab.com') THEN 'GitLab'
            WHEN contains(part['host'], 'bitbucket.org') THEN 'Bitbucket'
        END AS vcs,
        CASE WHEN vcs IS NOT NULL
            THEN lower(part['scheme']) || '://' || part['host'] || '/' || segments[1] || '/' || segments[2]
        END AS repo,
        CASE
            WHEN vcs = 'GitLab' THEN segments[5]
            WHEN vcs = 'GitHub' AND segments[3] = 'commit' THEN segments[4]
            WHEN vcs = 'Bitbucket' AND segments[3] = 'commits' THEN segments[4]
        END AS commit_hash
    FROM reference_items
),
links AS (
    SELECT cve_id, commit_hash, reference_url, ref_pos, vcs, repo, url
    FROM split_references WHERE commit_hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cve_id, commit_hash ORDER BY path, ref_pos, reference_url) = 1
)"""

CURRENT_LINK_CTES = f"{CURRENT_TREE_CTES}, {CVE_CTES}, {LINK_CTES}"

# Reads ``members`` (node, hash, counted) and defines ``clusters`` by computing the full transitive closure.
_CLUSTER_CTES = """
neighbours AS (SELECT DISTINCT a.node, b.node AS other FROM members a JOIN members b USING (hash)),
reach(node, other) AS (
    SELECT node, node FROM members
    UNION SELECT reach.node, neighbours.other FROM reach JOIN neighbours ON reach.other = neighbours.node
),
roots AS (SELECT node, min(other) AS root FROM reach GROUP BY node),
totals AS (
    SELECT root, count(DISTINCT node) AS nodes, count(DISTINCT counted) AS counted
    FROM members JOIN roots USING (node) GROUP BY root
),
clusters AS (SELECT node, root, nodes, counted FROM roots JOIN totals USING (root))"""

SPLIT_REFERENCE_URLS_SQL = f"""
WITH {CURRENT_LINK_CTES}
SELECT path, cve_id, ref_pos, reference_url, vcs, repo, commit_hash FROM split_references"""

BUILD_REPOSITORY_TABLE_SQL = f"WITH {CURRENT_LINK_CTES} FROM links"

STRICT_COMMIT_LINKS_SQL = f"""
WITH {CURRENT_LINK_CTES}
SELECT cve_id, commit_hash, ref_pos, vcs, repo, url
FROM split_references
WHERE part['host'] IN ('github.com.example', 'gitlab.com.example', 'bitbucket.org.example')
    AND (vcs <> 'GitLab' OR segments[4] = 'commit')
    AND regexp_full_match(commit_hash, '[0-9a-fA-F]{{7,64}}')
QUALIFY row_number() OVER (PARTITION BY cve_id, commit_hash ORDER BY path, ref_pos) = 1"""

RELINK_TEXT_STORE_SQL = f"""
WITH cve AS (SELECT '' AS path, * FROM ({IMPORT_TEXT_TABLE_SQL})), {LINK_CTES} FROM links"""

DEDUPE_STORED_LINKS_SQL = """
SELECT cve_id, commit_hash, reference_url, ref_pos, vcs, repo, url,
    count(*) OVER (PARTITION BY cve_id, commit_hash) AS copies
FROM stored_repository
QUALIFY row_number() OVER (
    PARTITION BY cve_id, commit_hash ORDER BY ref_pos, reference_url, url, repo, vcs) = 1"""

LINK_CHANGES_SQL = f"""
SELECT cve_id, commit_hash,
    CASE WHEN earlier.url IS NULL THEN 'added' WHEN later.url IS NULL THEN 'removed' ELSE 'rewritten'
    END AS change_type,
    earlier.reference_url AS old_reference, later.reference_url AS new_reference
FROM (WITH tree AS (FROM raw_cve_prev), {CVE_CTES}, {LINK_CTES} FROM links) earlier
FULL JOIN ({BUILD_REPOSITORY_TABLE_SQL}) later USING (cve_id, commit_hash)
WHERE old_reference IS DISTINCT FROM new_reference"""

TOP_REPOSITORIES_FROM_TREE_SQL = f"""
WITH top AS (
    SELECT repo, count(*) AS links, count(DISTINCT cve_id) AS cves
    FROM ({BUILD_REPOSITORY_TABLE_SQL}) GROUP BY repo ORDER BY links DESC, repo LIMIT 10
)
SELECT row_number() OVER (ORDER BY links DESC, repo)::INT AS rank, *,
    100 * links / sum(links) OVER () AS percent
FROM top"""

CVE_FIX_CLUSTERS_SQL = f"""
WITH RECURSIVE members AS (
    SELECT cve_id AS node,
        CASE WHEN regexp_full_match(commit_hash, '[0-9a-fA-F]{{7,64}}') THEN lower(commit_hash) END AS hash,
        hash AS counted
    FROM stored_repository
), {_CLUSTER_CTES}
SELECT node AS cve_id, root AS cluster_id, nodes AS cluster_cves, counted AS cluster_commits FROM clusters"""

REPOSITORY_FAMILIES_SQL = f"""
WITH RECURSIVE members AS (
    SELECT repo AS node,
        CASE WHEN regexp_full_match(commit_hash, '[0-9a-fA-F]{{40,64}}') THEN lower(commit_hash) END AS hash,
        cve_id AS counted
    FROM stored_repository
), {_CLUSTER_CTES}
SELECT node AS repo, root AS family_id, nodes AS family_repos, counted AS family_cves FROM clusters"""

BUILD_PRODUCT_INDEX_SQL = f"""
WITH {CURRENT_LINK_CTES},
items AS (SELECT cve_id, unnest(json_extract(cna, '$.affected[*]')) AS item FROM documents WHERE status = 'ok'),
entries AS (SELECT *, unnest(coalesce(nullif(json_extract(item, '$.versions[*]'), []), [NULL])) AS entry FROM items),
fixes AS (SELECT cve_id, list(DISTINCT url ORDER BY url) AS urls FROM links GROUP BY cve_id)
SELECT DISTINCT item ->> 'vendor' AS vendor, item ->> 'product' AS product, entry ->> 'version' AS version,
    entry ->> 'status' AS version_status, entry ->> 'lessThan' AS less_than,
    entry ->> 'lessThanOrEqual' AS less_than_or_equal, cve_id, coalesce(urls, []) AS commit_urls
FROM entries LEFT JOIN fixes USING (cve_id)"""
