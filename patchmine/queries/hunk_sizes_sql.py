"""DuckDB reference SQL for the ``hunk_sizes`` queries."""

_WORD_CTES = r"""
sides AS (
    SELECT file_id, hunk_pos, programming_language, unnest(['removed_lines', 'added_lines']) AS category,
        unnest([removed_lines, added_lines]) AS lines
    FROM stored_hunks
),
counted AS (
    SELECT *,
        regexp_extract_all(concat(array_to_string(lines, ' ')), '[^\s\p{Z}\x0b\x1c-\x1f\x85]+') AS word_list,
        len(word_list)::INT AS words
    FROM sides
),
occurrences AS (
    SELECT file_id, hunk_pos, category, (generate_subscripts(word_list, 1) - 1)::INT AS word_pos,
        unnest(word_list) AS word
    FROM counted
),
trimmed AS (
    SELECT category, words, quantile_cont(words, 0.95) OVER (PARTITION BY category) AS cutoff
    FROM counted QUALIFY words <= cutoff
)"""

_RATIO_BINS_SQL = """
SELECT bin::INT AS bin, bin * 0.04::DOUBLE AS lower_edge, (bin + 1) * 0.04::DOUBLE AS upper_edge,
    coalesce(sum(n) FILTER (
        ratio >= bin * 0.04::DOUBLE AND (ratio < (bin + 1) * 0.04::DOUBLE OR bin = 49 AND ratio = 2)
    ), 0)::BIGINT AS pairs
FROM range(50) bins(bin) LEFT JOIN (SELECT ratio, count(*) AS n FROM ratios GROUP BY ratio) ON true
GROUP BY bins.bin"""

HUNK_WORD_COUNTS_SQL = f"""
WITH {_WORD_CTES}
SELECT file_id, hunk_pos, category, words, [length(word)::INT FOR word IN word_list] AS word_lengths
FROM counted"""

WORD_COUNT_SUMMARY_SQL = f"""
WITH {_WORD_CTES}
SELECT category, cutoff, count(*) AS hunks, avg(words) AS mean, stddev_samp(words) AS std,
    min(words) AS min_words, quantile_cont(words, 0.25) AS q1, quantile_cont(words, 0.5) AS median,
    quantile_cont(words, 0.75) AS q3, max(words) AS max_words
FROM trimmed GROUP BY ALL"""

WORD_COUNT_DISTRIBUTION_SQL = f"""
WITH {_WORD_CTES} SELECT category, words, count(*) AS hunks FROM trimmed GROUP BY ALL"""

TRIM_HUNKS_BY_LANGUAGE_SQL = f"""
WITH {_WORD_CTES},
both_sides AS (
    SELECT file_id, hunk_pos, programming_language,
        max(words) FILTER (category = 'removed_lines') AS removed_words,
        max(words) FILTER (category = 'added_lines') AS added_words
    FROM counted GROUP BY ALL
)
SELECT *, quantile_cont(removed_words, 0.95) OVER (PARTITION BY programming_language) AS removed_cutoff,
    quantile_cont(added_words, 0.95) OVER (PARTITION BY programming_language) AS added_cutoff
FROM both_sides QUALIFY removed_words <= removed_cutoff AND added_words <= added_cutoff"""

WORD_LENGTH_RATIOS_SQL = f"""
WITH {_WORD_CTES}
SELECT file_id, hunk_pos, word_pos, length(removed.word)::INT AS removed_length,
    length(added.word)::INT AS added_length, added_length / removed_length AS ratio
FROM occurrences removed JOIN occurrences added USING (file_id, hunk_pos, word_pos)
WHERE removed.category = 'removed_lines' AND added.category = 'added_lines'"""

RATIO_HISTOGRAM_SQL = f"WITH ratios AS ({WORD_LENGTH_RATIOS_SQL}) {_RATIO_BINS_SQL}"

RATIO_HISTOGRAM_GLOBAL_SQL = f"""
WITH {_WORD_CTES},
chained AS (
    SELECT category, length(word) AS size,
        row_number() OVER (PARTITION BY category ORDER BY file_id, hunk_pos, word_pos) AS place
    FROM occurrences
),
ratios AS (
    SELECT added.size / removed.size AS ratio FROM chained removed JOIN chained added USING (place)
    WHERE removed.category = 'removed_lines' AND added.category = 'added_lines'
)
{_RATIO_BINS_SQL}"""

HUNK_LENGTH_INLIERS_SQL = """
WITH quartiles AS (
    SELECT *, quantile_cont(hunk_length, 0.25) OVER () AS q1, quantile_cont(hunk_length, 0.75) OVER () AS q3
    FROM stored_hunks
)
SELECT file_id, hunk_pos, hunk_length, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM quartiles WHERE hunk_length BETWEEN lower_bound AND upper_bound"""

HUNK_LENGTH_HISTOGRAM_SQL = f"""
WITH inliers AS ({HUNK_LENGTH_INLIERS_SQL}),
span AS (
    SELECT CASE WHEN min(hunk_length) = max(hunk_length) THEN 0.5 ELSE 0 END::DOUBLE AS margin,
        min(hunk_length) - margin AS low, max(hunk_length) + margin AS high
    FROM inliers HAVING count(*) > 0
),
bins AS (
    SELECT bin::INT AS bin, low + bin * ((high - low) / 100) AS lower_edge,
        CASE WHEN bin = 99 THEN high ELSE low + (bin + 1) * ((high - low) / 100) END AS upper_edge
    FROM (SELECT low, high, unnest(range(100)) AS bin FROM span)
)
SELECT bins.*, count(*) FILTER (hunk_length >= lower_edge AND (hunk_length < upper_edge OR bin = 99)) AS hunks
FROM bins LEFT JOIN inliers ON hunk_length BETWEEN lower_edge AND upper_edge GROUP BY ALL"""

# Ground truth: exact counts for ``approx_frequent_words`` and sorted values for ``approx_size_quantiles``.
EXACT_WORD_COUNTS_SQL = f"""
WITH {_WORD_CTES}
SELECT category, word, count(*) AS occurrences, sum(count(*)) OVER (PARTITION BY category) AS total_words
FROM occurrences GROUP BY category, word"""

SORTED_SIZES_SQL = f"""
WITH {_WORD_CTES},
sizes AS (
    SELECT programming_language, replace(category, 'lines', 'words') AS measure, words AS size FROM counted
    UNION ALL SELECT programming_language, 'hunk_length', hunk_length FROM stored_hunks
)
SELECT programming_language, measure, list(size ORDER BY size) AS sizes
FROM sizes WHERE size IS NOT NULL GROUP BY ALL"""
