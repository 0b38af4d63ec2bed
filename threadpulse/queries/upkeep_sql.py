"""DuckDB SQL equivalents of the queries in `queries.upkeep`."""

from threadpulse.queries.crawl_sql import LEADING_COMMENTS_SQL, SHOWN_COMMENTS
from threadpulse.queries.files_sql import (
    LEMMA_ENTRIES_SQL,
    LEXICON_ENTRIES_SQL,
    LOAD_LEMMAS_SQL,
    WHITESPACE_CHARS,
)

CRAWL_HEALTH_SQL = rf"""
WITH attempts AS (
    SELECT *, row_number() OVER (
               PARTITION BY run_date, url ORDER BY html IS NULL, fetched_at DESC, page_id DESC
           ) = 1 AS counts,
           ends_with(lower(rtrim(html, {WHITESPACE_CHARS})), '</html>') AS is_whole,
           regexp_matches(html, '(?i)<a[ \t\n\v\f\r]') AS has_link
    FROM fetched_pages
)
SELECT run_date, if(ends_with(url, '?sort=top'), 'thread', 'listing') AS kind,
       count(*) AS n_attempts, count(*) - count(html) AS n_failed_attempts,
       count(DISTINCT url) AS n_addresses,
       count(*) FILTER (counts AND html IS NULL) AS n_unfetched,
       count(*) FILTER (counts AND NOT is_whole) AS n_cut_off,
       count(*) FILTER (counts AND is_whole AND NOT has_link) AS n_error,
       count(*) FILTER (counts AND is_whole AND has_link) AS n_usable
FROM attempts GROUP BY ALL
"""

STOCK_REPLIES_SQL = f"""
SELECT body, count(DISTINCT link) AS n_posts, count(DISTINCT link) FILTER (pos = 1) AS n_first,
       max(run_date) AS last_date
FROM (
    SELECT run_date, link, unnest(comments) AS body, generate_subscripts(comments, 1) AS pos
    FROM ({LEADING_COMMENTS_SQL})
) WHERE body <> '' GROUP BY body HAVING n_posts >= 3
"""

FORUM_LIST_ADVICE_SQL = f"""
WITH posts AS (
    SELECT forum, link, max({SHOWN_COMMENTS}) AS shown, max(run_date) AS run_date
    FROM post_links WHERE NOT contains(link, '/user/') GROUP BY ALL
),
known AS (
    SELECT forum, ord IS NOT NULL AS is_followed, count(link) AS n_posts,
        avg(shown) AS mean_comments, max(run_date) AS last_date
    FROM forums FULL JOIN posts USING (forum) GROUP BY ALL
),
recent AS (SELECT DISTINCT run_date FROM post_links ORDER BY run_date DESC LIMIT 7)
SELECT *, CASE
    WHEN is_followed THEN if(last_date IN (FROM recent), 'keep', 'drop')
    WHEN lower(forum) IN (SELECT lower(forum) FROM forums) THEN 'respelling'
    WHEN mean_comments >= (SELECT avg(mean_comments) FROM known WHERE is_followed)
        AND last_date IN (FROM recent) THEN 'follow'
    ELSE 'ignore' END AS advice
FROM known
"""

AUDIT_DICTIONARIES_SQL = rf"""
WITH lemmas AS ({LOAD_LEMMAS_SQL}),
entries AS (
    SELECT 'lemmas' AS dictionary, line_no, line_no = max(line_no) OVER (PARTITION BY form) AS wins,
           regexp_full_match(form, '[\pL\pN]+') AS is_reachable
    FROM ({LEMMA_ENTRIES_SQL})
    UNION ALL
    SELECT 'sentiment', line_no, line_no = max(line_no) OVER (PARTITION BY word),
           word IN (SELECT lemma FROM lemmas WHERE regexp_full_match(form, '[\pL\pN]+'))
           OR regexp_full_match(word, '[\pL\pN]+') AND word NOT IN (SELECT form FROM lemmas)
    FROM ({LEXICON_ENTRIES_SQL})
)
SELECT dictionary, line_no, line, CASE
    WHEN bool_or(wins AND is_reachable) THEN 'used'
    WHEN bool_or(wins) THEN 'unreachable'
    WHEN count(wins) > 0 THEN 'overridden'
    WHEN trim(line, {WHITESPACE_CHARS}) <> '' THEN 'malformed'
    ELSE 'blank' END AS status
FROM (
    SELECT 'lemmas' AS dictionary, * FROM lemma_lines
    UNION ALL SELECT 'sentiment', * FROM sentiment_lines
) LEFT JOIN entries USING (dictionary, line_no)
GROUP BY dictionary, line_no, line
"""
