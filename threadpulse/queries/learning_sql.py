"""DuckDB SQL equivalents of the queries in `queries.learning` that have an exact definition."""

from threadpulse.queries.sentiment_sql import POST_SENTIMENT_WITH_CLAUSE

LEARNED_SENTIMENT_LEXICON_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE},
counts AS (
    SELECT lemma, count(DISTINCT id) FILTER (verdict = 1) AS n_liked,
           count(DISTINCT id) FILTER (verdict = 0) AS n_disliked,
           (n_liked + 1) * (SELECT count(*) + 2 FROM post_texts WHERE verdict = 0) AS pro,
           (n_disliked + 1) * (SELECT count(*) + 2 FROM post_texts WHERE verdict = 1) AS contra
    FROM marked JOIN meanings USING (term) JOIN post_texts ON id = post_id
    WHERE is_content GROUP BY lemma
)
SELECT lemma, n_liked, n_disliked, pro / contra AS ratio,
       CASE WHEN pro >= 3 * contra THEN 'positive' WHEN 3 * pro <= contra THEN 'negative' END
           AS label
FROM counts WHERE n_liked + n_disliked >= 5
"""

LEXICON_PROPAGATION_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE},
adjacent AS (
    SELECT if(is_content, lemma, NULL) AS a, lead(if(is_content, lemma, NULL)) OVER chunk AS b
    FROM marked JOIN meanings USING (term)
    WINDOW chunk AS (PARTITION BY id, sent_id, chunk_id ORDER BY pos)
),
edges AS MATERIALIZED (
    SELECT lemma, neighbour, count(*) AS weight, label AS seed
    FROM (SELECT unnest([a, b]) AS lemma, unnest([b, a]) AS neighbour FROM adjacent WHERE a <> b)
    LEFT JOIN lexicon ON word = lemma AND label IN ('positive', 'negative')
    GROUP BY ALL
),
masses(step, lemma, seed, positive_mass, negative_mass) AS (
    SELECT DISTINCT 0, lemma, seed, coalesce((seed = 'positive')::DOUBLE, 0),
           coalesce((seed = 'negative')::DOUBLE, 0)
    FROM edges
    UNION ALL
    SELECT step + 1, edges.lemma, edges.seed,
           coalesce((edges.seed = 'positive')::DOUBLE, sum(weight * positive_mass) / sum(weight)),
           coalesce((edges.seed = 'negative')::DOUBLE, sum(weight * negative_mass) / sum(weight))
    FROM masses JOIN edges ON neighbour = masses.lemma
    WHERE step < 10 GROUP BY step, edges.lemma, edges.seed
)
SELECT lemma, positive_mass, negative_mass FROM masses WHERE step = 10 AND seed IS NULL
"""
