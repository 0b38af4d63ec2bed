"""DuckDB SQL equivalents of the final results of `queries.streams`."""

from threadpulse.queries.crawl_sql import LEADING_COMMENTS_SQL
from threadpulse.queries.jobs_sql import INSIGHT_RUN_SQL
from threadpulse.queries.sentiment_sql import POST_SENTIMENT_WITH_CLAUSE, SENTIMENT_CTES
from threadpulse.queries.trends_sql import MENTIONS_WITH_CLAUSE

STREAM_COMMENT_INGEST_SQL = """
SELECT DISTINCT capture_id, run_date, forum, link, pos, body, fetched_at,
       arrived_at - fetched_at > INTERVAL 1 HOUR AS is_late
FROM post_comments
"""

STREAM_DELIVERY_MONITOR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, arrived_at) AS hour_start, count(*) AS n_captures,
       count(*) - count(body) AS n_unreadable,
       count(*) FILTER (arrived_at - fetched_at > INTERVAL 1 HOUR) AS n_late,
       max(floor(epoch(arrived_at)) - floor(epoch(fetched_at)))::BIGINT AS longest_delay_seconds
FROM (SELECT DISTINCT * FROM post_comments) GROUP BY ALL
"""

STREAM_POST_TEXTS_SQL = f"""
SELECT run_date, forum, link, coalesce(len(comments), 0)::INT AS n_comments, text
FROM (SELECT DISTINCT run_date, forum, link FROM post_comments)
LEFT JOIN ({LEADING_COMMENTS_SQL}) USING (run_date, forum, link)
"""

STREAM_FORUM_MOOD_SQL = f"""
WITH texts AS (
    SELECT DISTINCT capture_id AS id, body AS text, forum, fetched_at
    FROM post_comments WHERE body IS NOT NULL
), {SENTIMENT_CTES}
SELECT forum, time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start, count(*) AS n_captures,
       count(*) FILTER (score > 0) AS n_positive, count(*) FILTER (score < 0) AS n_negative,
       coalesce(sum(score), 0) AS total_score
FROM texts JOIN text_scores USING (id) GROUP BY ALL
"""

STREAM_POSITIVE_POSTS_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE}
SELECT post_id, run_date, link, string_agg(keyword, ',' ORDER BY rank) AS keyword_string,
       result_score_double
FROM site_posts JOIN keywords USING (id) WHERE result_score_double > 0 GROUP BY ALL
"""

STREAM_KEYWORD_TRENDS_SQL = f"""{MENTIONS_WITH_CLAUSE}
SELECT time_bucket(INTERVAL 6 HOURS, written_at) - to_hours(hours_back) AS window_start, keyword,
       count(*) AS n_posts, min(written_at) AS first_seen
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM mentions)
GROUP BY ALL HAVING n_posts >= 3
"""

STREAM_COMMENT_FILE_REPORTS_SQL = INSIGHT_RUN_SQL

STREAM_LINK_COMMENT_MATCH_SQL = """
SELECT l.run_date, l.forum, l.pos, l.link, count(DISTINCT capture_id) AS n_captures,
       min(fetched_at) AS first_fetched_at
FROM post_links l LEFT JOIN post_comments c
    ON c.run_date = l.run_date AND c.forum = l.forum AND c.link = l.link || '?sort=top'
    AND fetched_at BETWEEN seen_at AND seen_at + INTERVAL 1 HOUR
WHERE NOT contains(l.link, '/user/') GROUP BY ALL
"""
