"""DuckDB reference implementations of the queries that can be expressed in SQL."""

from threadpulse.llm.recipe import ALLOWED_PATTERNS, BLOCKED_PATTERNS, SITE_RULES

# Brute force: evaluates every rule against every URL, without an index.
URL_VERDICTS_SQL = rf"""
WITH addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1) AS address
    FROM pages
), sites (host, path, verdict) AS (
    VALUES {", ".join(map(str, SITE_RULES))}
), patterns AS (
    SELECT unnest({list(BLOCKED_PATTERNS)}) AS pattern, 'block' AS verdict
    UNION ALL SELECT unnest({list(ALLOWED_PATTERNS)}), 'allow'
), expressions AS (
    SELECT *, '(?is)' || replace(replace(replace(replace(regexp_escape(pattern),
        '\*', '.*'), '\^', '([^a-z0-9]|$)'), '\|\|', '^([^/?#]*\.)?'), '\|', '$') AS expression
    FROM patterns
), fits AS (
    SELECT page_id, s.host || s.path AS rule, verdict, NULL AS pattern
    FROM addresses a JOIN sites s
        ON ends_with('.' || a.host, '.' || s.host) AND starts_with(a.path, s.path)
    UNION ALL
    SELECT page_id, NULL, verdict, pattern
    FROM addresses JOIN expressions ON regexp_matches(address, expression)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM addresses LEFT JOIN fits USING (page_id)
QUALIFY row_number() OVER (
    PARTITION BY page_id
    ORDER BY length(rule) DESC, length(pattern) DESC, fits.verdict DESC, rule DESC, pattern DESC
) = 1
"""
