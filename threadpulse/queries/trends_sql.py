"""DuckDB SQL equivalents of the queries in `queries.trends`."""

from threadpulse.queries.keywords_sql import TOP_KEYWORDS_SQL

MENTIONS_WITH_CLAUSE = f"""
WITH mentions AS (
    SELECT post_id, keyword, run_date, forum, written_at
    FROM ({TOP_KEYWORDS_SQL}) JOIN post_texts USING (post_id)
),
daily AS (SELECT run_date, keyword, count(*) AS n_posts FROM mentions GROUP BY ALL)"""

TRENDING_KEYWORDS_SQL = f"""{MENTIONS_WITH_CLAUSE},
lifts AS (
    SELECT this.*, coalesce(sum(earlier.n_posts), 0)::BIGINT AS prior_posts,
           7 * this.n_posts / (prior_posts + 7) AS lift
    FROM daily this LEFT JOIN daily earlier
        ON earlier.keyword = this.keyword AND this.run_date - earlier.run_date BETWEEN 1 AND 7
    GROUP BY this.run_date, this.keyword, this.n_posts
)
SELECT run_date,
       row_number() OVER (PARTITION BY run_date ORDER BY lift DESC, n_posts DESC, keyword)::INT
           AS rank,
       keyword, n_posts, prior_posts, lift
FROM lifts QUALIFY rank <= 20
"""

FORUM_DISTINCTIVE_KEYWORDS_SQL = f"""{MENTIONS_WITH_CLAUSE},
counts AS (
    SELECT forum, keyword, count(*) AS n_posts, count(*) OVER (PARTITION BY keyword) AS n_forums
    FROM mentions GROUP BY forum, keyword
),
weights AS (
    SELECT *, n_posts * ln((SELECT count(DISTINCT forum) FROM post_texts) / n_forums) AS weight
    FROM counts
)
SELECT forum,
       row_number() OVER (PARTITION BY forum ORDER BY round(weight, 8) DESC, keyword)::INT AS rank,
       keyword, n_posts, n_forums, weight
FROM weights QUALIFY rank <= 10
"""

KEYWORD_FORECAST_SQL = f"""{MENTIONS_WITH_CLAUSE},
days AS (
    SELECT run_date, count(*) AS day_posts, run_date - max(run_date) OVER () - 1 AS x
    FROM post_texts GROUP BY run_date
),
shares AS (
    SELECT keyword, n_posts, x, coalesce(n_posts, 0) / day_posts AS share
    FROM (
        SELECT keyword, unnest((SELECT list(run_date) FROM days)) AS run_date
        FROM daily GROUP BY keyword HAVING count(*) >= 3
    ) JOIN days USING (run_date) LEFT JOIN daily USING (keyword, run_date)
)
SELECT keyword, count(n_posts) AS n_days, round(regr_slope(share, x), 12) + 0 AS slope,
       round(least(greatest(regr_intercept(share, x), 0), 1), 12) AS forecast
FROM shares GROUP BY keyword
"""

KEYWORD_FORECAST_ERRORS_SQL = f"""{MENTIONS_WITH_CLAUSE},
days AS (
    SELECT run_date, count(*) AS day_posts, row_number() OVER (ORDER BY run_date DESC) - 1 AS age
    FROM post_texts GROUP BY run_date
),
shares AS (
    SELECT keyword, n_posts, age, coalesce(n_posts, 0) / day_posts AS share,
           run_date - (SELECT run_date FROM days WHERE age = 1) - 1 AS x
    FROM (
        SELECT keyword, unnest((SELECT list(run_date) FROM days)) AS run_date
        FROM daily JOIN days USING (run_date) WHERE age > 0 GROUP BY keyword HAVING count(*) >= 3
    ) JOIN days USING (run_date) LEFT JOIN daily USING (keyword, run_date)
),
guesses AS (
    SELECT max(share) FILTER (age = 0) AS actual, unnest(['line', 'previous', 'mean']) AS method,
           unnest([
               round(least(greatest(regr_intercept(share, x) FILTER (age > 0), 0), 1), 12),
               max(share) FILTER (age = 1),
               avg(share) FILTER (age > 0)
           ]) AS guess
    FROM shares GROUP BY keyword
)
SELECT method, count(*) AS n_keywords, avg(abs(guess - actual)) AS mean_error
FROM guesses GROUP BY method
"""

KEYWORD_SPREAD_SQL = f"""{MENTIONS_WITH_CLAUSE},
arrivals AS (
    SELECT keyword, forum, min(run_date) AS arrival, count(*) AS n,
           min(arrival) OVER (PARTITION BY keyword) AS first_date,
           row_number() OVER (PARTITION BY keyword ORDER BY arrival, n DESC, forum) AS place
    FROM mentions GROUP BY keyword, forum
)
SELECT keyword, arg_min(forum, place) AS origin, first_date, count(*) AS n_forums,
       sum(n)::BIGINT AS n_posts, avg(arrival - first_date) FILTER (place > 1) AS mean_lag_days
FROM arrivals GROUP BY keyword, first_date HAVING n_forums > 1
"""

KEYWORD_PAIRS_SQL = f"""{MENTIONS_WITH_CLAUSE},
counted AS (SELECT *, count(*) OVER (PARTITION BY keyword) AS n FROM mentions)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) / least(a.n, b.n) AS overlap
FROM counted a JOIN counted b ON a.post_id = b.post_id AND a.keyword < b.keyword
WHERE NOT list_has_any(split(a.keyword, ' '), split(b.keyword, ' '))
GROUP BY a.keyword, b.keyword, a.n, b.n HAVING n_both >= 3
"""

_EDGES_WITH_CLAUSE = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([keyword_a, keyword_b]) AS keyword, unnest([keyword_b, keyword_a]) AS neighbour,
           n_both, overlap
    FROM ({KEYWORD_PAIRS_SQL})
)"""

KEYWORD_TOPICS_SQL = f"""{_EDGES_WITH_CLAUSE},
reached(keyword, origin) AS (
    SELECT keyword, keyword FROM edges WHERE overlap >= 0.5
    UNION
    SELECT neighbour, origin FROM reached JOIN edges USING (keyword) WHERE overlap >= 0.5
)
SELECT *, count(*) OVER (PARTITION BY topic) AS topic_size
FROM (SELECT keyword, min(origin) AS topic FROM reached GROUP BY keyword)
"""

KEYWORD_CENTRALITY_SQL = f"""{_EDGES_WITH_CLAUSE},
nodes AS (
    SELECT keyword, sum(n_both)::BIGINT AS strength, count(*) OVER () AS n
    FROM edges GROUP BY keyword
),
ranks(step, keyword, centrality) AS (
    SELECT 0, keyword, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, 0.15 / n + 0.85 * sum(centrality * n_both / strength)
    FROM ranks JOIN edges USING (keyword) JOIN nodes USING (keyword)
    WHERE step < 20 GROUP BY step, neighbour, n
)
SELECT keyword, strength, centrality FROM ranks JOIN nodes USING (keyword) WHERE step = 20
"""
