"""DuckDB SQL reference implementations of `queries.crawl`."""

# SQL expression that parses the comment count from the ``caption`` column.
SHOWN_COMMENTS = """
CASE WHEN caption = 'comment' THEN 0
     WHEN regexp_full_match(caption, '[0-9](,*[0-9]){0,14} comments?')
     THEN regexp_replace(caption, '[^0-9]', '', 'g')::BIGINT END"""

ELIGIBLE_LINKS_SQL = f"""
SELECT run_date, forum, link || '?sort=top' AS link, pos,
       CASE WHEN contains(link, '/comments/') THEN regexp_extract(link, '/comments/([^/]*)', 1) END
           AS post_code,
       {SHOWN_COMMENTS} AS shown_comments
FROM (
    FROM post_links SEMI JOIN forums USING (forum) WHERE NOT contains(link, '/user/')
    QUALIFY row_number() OVER (PARTITION BY run_date, forum, link ORDER BY pos DESC) = 1
)
"""

FORUM_LINK_LISTS_SQL = """
SELECT run_date, forum, count(link) AS n_links,
       coalesce(list(link ORDER BY pos) FILTER (link IS NOT NULL), []) AS links
FROM (
    SELECT forum, unnest((SELECT list(DISTINCT run_date) FROM post_links)) AS run_date FROM forums
)
LEFT JOIN (SELECT DISTINCT * FROM post_links) USING (run_date, forum)
GROUP BY ALL
"""

NUMBER_POSTS_SQL = f"""
SELECT row_number() OVER (ORDER BY run_date, ord, forum, pos) - 1 AS row_id, run_date, forum, link
FROM ({ELIGIBLE_LINKS_SQL}) JOIN forums USING (forum)
"""

PRESENT_COMMENTS_SQL = """
SELECT run_date, forum, link,
       row_number() OVER (PARTITION BY run_date, forum, link ORDER BY pos)::INT AS rank, pos, body
FROM (
    FROM post_comments QUALIFY row_number() OVER (
        PARTITION BY run_date, forum, link, pos ORDER BY fetched_at DESC, capture_id DESC
    ) = 1
)
WHERE pos >= 1 AND body IS NOT NULL
"""

TOP_COMMENTS_SQL = f"SELECT * FROM ({PRESENT_COMMENTS_SQL}) WHERE rank <= 8"

# A comment's rank equals its position if and only if it comes before the first gap.
COMMENT_GAPS_SQL = f"""
SELECT run_date, forum, link, count(pos) AS n_present,
       count(*) FILTER (pos = rank) + 1 AS first_missing,
       count(*) FILTER (pos = rank AND pos <= 8) AS n_kept,
       count(*) FILTER (pos > rank AND pos <= 8) AS n_lost
FROM (SELECT DISTINCT run_date, forum, link FROM post_comments)
LEFT JOIN ({PRESENT_COMMENTS_SQL}) USING (run_date, forum, link)
GROUP BY ALL
"""

LEADING_COMMENTS_SQL = f"""
SELECT run_date, forum, link, list(body ORDER BY pos) AS comments,
       nullif(string_agg(body, ' ' ORDER BY pos), '') AS text
FROM ({TOP_COMMENTS_SQL}) WHERE pos = rank GROUP BY ALL
"""

POST_COMMENT_TEXTS_SQL = f"""
SELECT run_date, forum, link, coalesce(comments, []) AS comments, text
FROM ({ELIGIBLE_LINKS_SQL}) LEFT JOIN ({LEADING_COMMENTS_SQL}) USING (run_date, forum, link)
"""

HARVEST_TOTALS_SQL = f"""
SELECT CASE grouping(run_date, forum) WHEN 0 THEN 'forum' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       run_date, forum, count(*) AS n_posts,
       count(*) FILTER (len(comments) = 0) AS n_without_comments,
       coalesce(sum(len(comments)), 0)::BIGINT AS n_comments
FROM ({POST_COMMENT_TEXTS_SQL}) GROUP BY ROLLUP (run_date, forum)
"""

TOP_COMMENT_CHURN_SQL = f"""
WITH crawls AS (
    SELECT run_date, forum, link, list(body ORDER BY rank) AS bodies
    FROM ({TOP_COMMENTS_SQL}) GROUP BY ALL
)
SELECT this.run_date, this.forum, this.link, earlier.run_date AS previous_date,
       len(list_intersect(this.bodies, earlier.bodies))::INT AS n_kept,
       (list_unique(this.bodies) - n_kept)::INT AS n_new,
       (list_unique(earlier.bodies) - n_kept)::INT AS n_gone,
       this.bodies = earlier.bodies AS unchanged
FROM crawls this
ASOF JOIN crawls earlier
    ON this.forum = earlier.forum AND this.link = earlier.link AND this.run_date > earlier.run_date
"""
