"""DuckDB reference SQL for the ``records`` queries.

Names that end in ``_CTES`` are fragments of a ``WITH`` clause, shared between queries.
"""


def iso_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 timestamp. The connection time zone must be UTC."""
    return rf"CASE WHEN regexp_matches({expr}, '^\d{{4}}-\d\d-\d\d') THEN try_cast({expr} AS TIMESTAMPTZ) END"


def id_year_sql(cve_id: str) -> str:
    year_expr = f"split_part({cve_id}, '-', 2)"
    return f"CASE WHEN regexp_full_match({year_expr}, '[0-9]+') THEN try_cast({year_expr} AS INT) END"


IS_CVE_FILE = "ends_with(path, '.json') AND contains(path, 'CVE')"

CURRENT_TREE_CTES = "tree AS (FROM raw_cve)"

CHANGED_TREE_CTES = f"""
latest AS (
    FROM cve_changes WHERE {IS_CVE_FILE} QUALIFY row_number() OVER (PARTITION BY path ORDER BY seq DESC) = 1
),
tree AS (
    FROM raw_cve WHERE path NOT IN (SELECT path FROM latest)
    UNION ALL SELECT path, content FROM latest WHERE change_type <> 'deleted' AND content IS NOT NULL
)"""

CATALOG_CTES = f"""
stems AS (
    SELECT path, string_split(path, '/')[-1][:-6] AS cve_id FROM raw_cve WHERE ends_with(path, '.json')
),
catalog AS (SELECT *, {id_year_sql("cve_id")} AS id_year FROM stems WHERE contains(lower(cve_id), 'cve'))"""

# Reads ``tree`` and defines ``documents`` and ``cve``.
CVE_CTES = rf"""
scanned AS (
    SELECT *,
        regexp_extract_all(content, '"url"\s*:\s*"([^"\n]*)"', 1) AS urls,
        [url FOR url IN urls IF contains(url, 'commit')] AS commit_urls,
        CASE WHEN json_valid(content) THEN content::JSON END AS document
    FROM tree WHERE ends_with(path, '.json')
),
documents AS (
    SELECT *,
        len(commit_urls) > 0 AS gated,
        document -> '$.cveMetadata' AS metadata,
        document -> '$.containers.cna' AS cna,
        metadata ->> 'cveId' AS cve_id,
        metadata ->> 'state' AS state,
        CASE
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN cve_id IS NULL THEN 'no_id'
            WHEN json_type(cna) IS DISTINCT FROM 'OBJECT' THEN 'no_cna'
            ELSE 'ok'
        END AS status
    FROM scanned
),
cve AS (
    SELECT *,
        {id_year_sql("cve_id")} AS id_year,
        metadata ->> 'assignerShortName' AS assigner_short_name,
        {iso_timestamp_sql("(metadata ->> 'datePublished')")} AS date_published,
        {iso_timestamp_sql("(metadata ->> 'dateUpdated')")} AS date_updated,
        cna ->> 'title' AS meta_title,
        nullif([(entry ->> 'value') FOR entry IN json_extract(cna, '$.descriptions[*]')], []) AS descriptions,
        nullif([(entry ->> 'url') FOR entry IN json_extract(cna, '$.references[*]')], []) AS reference_urls,
        CASE WHEN json_array_length(cna, '$.problemTypes') > 0
            THEN coalesce(nullif(cna ->> '$.problemTypes[*].descriptions[*].cweId', []), ['unknown'])
        END AS problem_types,
        CASE
            WHEN json_array_length(cna, '$.impacts') > 0 THEN cna ->> '$.impacts[*].capecId'
            WHEN len(json_keys(cna, '$.impacts')) > 0
                THEN [id FOR id IN [cna ->> '$.impacts.capecId'] IF id IS NOT NULL]
        END AS impacts,
        cna ->> 'metrics' AS metrics
    FROM documents WHERE gated AND status = 'ok'
)"""

_TYPED_VALUE = """
    CASE json_type(value)
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS value_type,
    CASE WHEN value_type IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
    CASE WHEN value_type = 'number' THEN value::DOUBLE END AS number_value,
    CASE WHEN value_type IN ('array', 'object') THEN value::VARCHAR END AS json_value"""

_LEAF_CTES = """
nodes(path, origin, name, value) AS (
    SELECT path, unnest(['metadata', 'cna']), NULL::VARCHAR, unnest([metadata, cna]) FROM cve
    UNION ALL
    SELECT nodes.path, origin, concat_ws('_', name, replace(member.key, '.', '_')), member.value
    FROM nodes, json_each(nodes.value) AS member WHERE json_type(nodes.value) = 'OBJECT'
),
leaves AS (FROM nodes WHERE json_type(value) NOT IN ('OBJECT', 'NULL') AND NOT contains(name, 'x_legacy'))"""

# Reads ``rated`` (id, metrics) and defines ``metric_values``.
METRIC_CTES = """
metric_keys AS (
    SELECT rated.id, metric.key::INT AS metric_pos, member.key, member.value
    FROM rated,
        json_each(CASE WHEN json_valid(metrics) AND starts_with(ltrim(metrics), '[') THEN metrics END) metric,
        json_each(metric.value) member
    WHERE metric.type = 'OBJECT'
),
metric_values AS (
    SELECT id, metric_pos, key AS name, value FROM metric_keys WHERE json_type(value) NOT IN ('OBJECT', 'NULL')
    UNION ALL
    SELECT family.id, metric_pos, family.key || '_' || field.key, field.value
    FROM metric_keys family, json_each(family.value) field
    WHERE json_type(family.value) = 'OBJECT' AND field.type <> 'NULL'
)"""

_WIDE_COLUMN_CTES = f"""
{CVE_CTES}, {_LEAF_CTES},
rated AS (SELECT path AS id, metrics FROM cve), {METRIC_CTES},
names AS (
    SELECT path, name FROM leaves
    UNION ALL SELECT DISTINCT id, name FROM metric_values WHERE NOT contains(name, 'x_legacy')
),
cells AS (
    SELECT path, name FROM names WHERE name NOT IN ('references', 'descriptions', 'problemTypes', 'impacts')
    UNION ALL SELECT path, 'references' FROM cve WHERE reference_urls IS NOT NULL
    UNION ALL SELECT path, 'descriptions' FROM cve WHERE descriptions IS NOT NULL
    UNION ALL SELECT path, 'problemTypes' FROM cve WHERE problem_types IS NOT NULL
    UNION ALL SELECT path, 'impacts' FROM cve WHERE impacts IS NOT NULL
),
wide_columns AS (
    SELECT CASE name WHEN 'STATE' THEN 'meta_state' WHEN 'title' THEN 'meta_title' ELSE name END AS column_name,
        count(*) AS filled, list(path) AS paths
    FROM cells WHERE name NOT IN (SELECT name FROM names GROUP BY path, name HAVING count(*) > 1)
    GROUP BY ALL
)"""

CVE_CATALOG_SQL = f"WITH {CATALOG_CTES} FROM catalog"

VALIDATE_CVE_DOCUMENTS_SQL = f"""
WITH {CURRENT_TREE_CTES}, {CVE_CTES} SELECT path, status, cve_id, state FROM documents"""

COMMIT_LINK_GATE_SQL = f"""
WITH {CURRENT_TREE_CTES}, {CVE_CTES}
SELECT path, len(urls)::INT AS url_count, commit_urls FROM documents WHERE gated"""

BUILD_CVE_TABLE_SQL = f"""
WITH {CURRENT_TREE_CTES}, {CVE_CTES}
SELECT path, cve_id, id_year, state, assigner_short_name, date_published, date_updated, meta_title,
    descriptions, reference_urls, problem_types, impacts
FROM cve"""

FLATTEN_CVE_FIELDS_SQL = f"""
WITH RECURSIVE {CURRENT_TREE_CTES}, {CVE_CTES}, {_LEAF_CTES},
typed AS (SELECT *, {_TYPED_VALUE} FROM leaves)
SELECT path, origin, name, value_type, text_value, number_value,
    CASE WHEN value_type = 'array' THEN json_array_length(value)::INT END AS items, json_value
FROM typed"""

BUILD_CVE_WIDE_TABLE_SQL = f"""
WITH RECURSIVE {CURRENT_TREE_CTES}, {_WIDE_COLUMN_CTES} SELECT column_name, filled FROM wide_columns"""

COLLECT_WIDE_INCREMENTAL_SQL = f"""
SELECT later.path, later.cve_id,
    CASE WHEN earlier.path IS NULL THEN 'inserted' WHEN earlier.content <> later.content THEN 'updated'
        ELSE 'kept'
    END AS action,
    filled_columns
FROM (
    WITH RECURSIVE tree AS (FROM raw_cve WHERE {IS_CVE_FILE} UNION ALL FROM raw_cve_prev WHERE NOT ({IS_CVE_FILE})),
    {_WIDE_COLUMN_CTES}
    SELECT path, cve_id, content, list(column_name ORDER BY column_name) AS filled_columns
    FROM cve JOIN (SELECT column_name, unnest(paths) AS path FROM wide_columns) USING (path) GROUP BY ALL
) later
LEFT JOIN (WITH tree AS (FROM raw_cve_prev), {CVE_CTES} FROM cve) earlier ON earlier.path = later.path"""

REFRESH_CVE_WIDE_TABLE_SQL = f"""
SELECT column_name, coalesce(earlier.filled, 0) AS filled_before, coalesce(later.filled, 0) AS filled_after
FROM ({BUILD_CVE_WIDE_TABLE_SQL}) earlier
FULL JOIN (WITH RECURSIVE {CHANGED_TREE_CTES}, {_WIDE_COLUMN_CTES} FROM wide_columns) later
USING (column_name)"""

METRIC_ENTRIES_SQL = f"""
WITH rated AS (SELECT cve_id AS id, metrics FROM stored_cve), {METRIC_CTES}
SELECT id AS cve_id, metric_pos, name, {_TYPED_VALUE} FROM metric_values"""

METRIC_SCORES_WIDE_SQL = f"""
SELECT cve_id,
    arg_min(number_value, metric_pos) FILTER (name = 'cvssV2_0_baseScore') AS score_v2_0,
    arg_min(number_value, metric_pos) FILTER (name = 'cvssV3_0_baseScore') AS score_v3_0,
    arg_min(number_value, metric_pos) FILTER (name = 'cvssV3_1_baseScore') AS score_v3_1,
    arg_min(number_value, metric_pos) FILTER (name = 'cvssV4_0_baseScore') AS score_v4_0,
    arg_min(text_value, metric_pos) FILTER (name = 'cvssV3_1_baseSeverity') AS severity_v3_1,
    arg_min(text_value, metric_pos) FILTER (name = 'cvssV3_1_vectorString') AS vector_v3_1,
    arg_min(text_value, metric_pos) FILTER (name = 'format') AS metric_format
FROM stored_cve LEFT JOIN ({METRIC_ENTRIES_SQL}) USING (cve_id)
GROUP BY cve_id"""
