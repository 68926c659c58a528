"""DuckDB reference SQL for the ``reports`` queries."""

from patchmine.queries.fixes_sql import CITED_HUNK_CTES, NAMED_WEAKNESSES_SQL
from patchmine.queries.records_sql import CATALOG_CTES, id_year_sql


def build_top_ten_sql(source: str, group_key: str, count_alias: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, {group_key})::INT AS rank, {group_key}, count(*) AS {count_alias}
    FROM {source} GROUP BY {group_key} QUALIFY rank <= 10"""


def add_percent_sql(subquery: str, measure_col: str) -> str:
    return f"SELECT *, 100 * {measure_col} / sum({measure_col}) OVER () AS percent FROM ({subquery})"


_CWE_LISTS_SQL = """(
    SELECT CASE WHEN problem_types IS NULL THEN 'None' ELSE concat(array_to_string(problem_types, ','))
    END AS cwe_list
    FROM stored_cve
)"""

TOP_CWE_LISTS_SQL = build_top_ten_sql(_CWE_LISTS_SQL, "cwe_list", "cves")

TOP_CWES_SQL = build_top_ten_sql(f"({NAMED_WEAKNESSES_SQL})", "cwe_id", "cves")

TOP_PATCH_LANGUAGES_SQL = build_top_ten_sql(
    "stored_patches", "programming_language", "files"
)

TOP_HUNK_LANGUAGES_SQL = add_percent_sql(
    build_top_ten_sql("stored_hunks", "programming_language", "hunks"), "hunks"
)

TOP_CITED_PATCH_LANGUAGES_SQL = build_top_ten_sql(
    f"(WITH {CITED_HUNK_CTES} FROM citations JOIN counted_files USING (url))",
    "programming_language",
    "files",
)

TOP_CITED_HUNK_LANGUAGES_SQL = add_percent_sql(
    build_top_ten_sql(
        f"(WITH {CITED_HUNK_CTES} FROM cited_hunks)", "programming_language", "hunks"
    ),
    "hunks",
)

TOP_REPOSITORIES_SQL = f"""
SELECT rank, repo, array_to_string(string_split(repo, '/')[-2:], '/') AS owner_name,
    string_split(repo, '/')[-1] AS short_name, links, percent
FROM ({add_percent_sql(build_top_ten_sql("stored_repository", "repo", "links"), "links")})"""

TOP_CWES_PER_YEAR_SQL = f"""
WITH named AS (SELECT *, {id_year_sql("cve_id")} AS id_year FROM ({NAMED_WEAKNESSES_SQL})),
years AS (SELECT id_year, count(DISTINCT cve_id) AS total FROM named GROUP BY id_year),
counts AS (SELECT id_year, cwe_id, count(*) AS cves FROM named GROUP BY ALL)
SELECT id_year, row_number() OVER (PARTITION BY id_year ORDER BY cves DESC, cwe_id)::INT AS rank, cwe_id, cves,
    100 * cves / total AS percent
FROM counts JOIN years USING (id_year) QUALIFY rank <= 10"""

YEARLY_REPORT_SQL = f"""
WITH {CATALOG_CTES},
in_tree AS (SELECT id_year, count(*) AS n FROM catalog GROUP BY ALL),
in_store AS (SELECT {id_year_sql("cve_id")} AS id_year, count(*) AS n FROM stored_cve GROUP BY ALL)
SELECT id_year, coalesce(in_tree.n, 0) AS total, coalesce(in_store.n, 0) AS included,
    100 * included / in_tree.n AS percent
FROM in_tree FULL JOIN in_store USING (id_year) WHERE id_year IS NOT NULL"""

YEARLY_TREND_SQL = f"""
WITH years AS (
    SELECT id_year, (row_number() OVER (ORDER BY id_year) - 1)::INT AS year_pos, total FROM ({YEARLY_REPORT_SQL})
)
SELECT *, nullif(regr_slope(total, year_pos) OVER (), 'NaN'::DOUBLE) AS slope,
    regr_intercept(total, year_pos) OVER () AS intercept, intercept + slope * year_pos AS fitted
FROM years"""

SERIES_TRENDS_SQL = " UNION ALL ".join(
    f"""SELECT '{series}' AS series, count(*) AS n_years,
        nullif(regr_slope({series}, id_year), 'NaN'::DOUBLE) AS slope,
        regr_intercept({series}, id_year) AS intercept
    FROM ({YEARLY_REPORT_SQL})""" for series in ("total", "included")
)

LANGUAGE_SHARE_BY_YEAR_SQL = f"""
WITH touched AS (
    SELECT DISTINCT {id_year_sql("cve_id")} AS id_year, cve_id, programming_language
    FROM stored_repository JOIN stored_patches USING (url)
),
years AS (SELECT id_year, count(DISTINCT cve_id) AS total FROM touched GROUP BY id_year),
counts AS (SELECT id_year, programming_language, count(*) AS cves FROM touched GROUP BY ALL)
SELECT counts.*, 100 * cves / total AS percent,
    sum(cves) OVER (PARTITION BY programming_language ORDER BY id_year)::BIGINT AS cumulative_cves
FROM counts JOIN years USING (id_year)"""

CATALOG_COVERAGE_SQL = f"""
WITH {CATALOG_CTES},
counts AS (SELECT (SELECT count(*) FROM catalog) AS total_cves, (SELECT count(*) FROM stored_cve) AS cve_rows)
SELECT *, 100 * cve_rows / nullif(total_cves, 0) AS included_percent FROM counts"""

ANALYSIS_REPORT_SQL = f"""
SELECT 'cve_rows' AS measure, count(*)::DOUBLE AS amount FROM stored_cve
UNION ALL SELECT 'repository_rows', count(*) FROM stored_repository
UNION ALL SELECT 'patch_rows', count(*) FROM stored_patches
UNION ALL SELECT 'hunk_rows', count(*) FROM stored_hunks
UNION ALL SELECT 'cve_columns', count(*) FROM (DESCRIBE stored_cve)
UNION ALL SELECT 'repository_columns', count(*) FROM (DESCRIBE stored_repository)
UNION ALL SELECT 'patch_columns', count(*) FROM (DESCRIBE stored_patches)
UNION ALL SELECT 'hunk_columns', count(*) FROM (DESCRIBE stored_hunks)
UNION ALL SELECT 'projects', count(DISTINCT repo) FROM stored_repository
UNION ALL SELECT 'cwe_lists', count(*) FROM (SELECT DISTINCT problem_types FROM stored_cve)
UNION ALL SELECT 'total_cves', total_cves FROM ({CATALOG_COVERAGE_SQL})
UNION ALL SELECT 'included_percent', included_percent FROM ({CATALOG_COVERAGE_SQL})
UNION ALL SELECT 'yearly_slope', any_value(slope) FROM ({YEARLY_TREND_SQL})"""

# Ground truth: exact counts for ``approx_distinct_counts``.
EXACT_DISTINCT_COUNTS_SQL = """
SELECT coalesce(vcs, 'all') AS vcs, count(*) AS links, count(DISTINCT repo) AS projects,
    count(DISTINCT cve_id) AS cves, count(DISTINCT url) AS commits
FROM stored_repository GROUP BY ROLLUP (stored_repository.vcs)"""
