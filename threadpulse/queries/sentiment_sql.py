"""DuckDB SQL equivalents of the queries in `queries.sentiment`.

The ``*_CTES`` constants are WITH clause fragments that require a preceding ``texts(id, text)`` CTE.
"""

from threadpulse.queries.crawl_sql import (
    ELIGIBLE_LINKS_SQL,
    POST_COMMENT_TEXTS_SQL,
    PRESENT_COMMENTS_SQL,
)
from threadpulse.queries.files_sql import (
    LOAD_LEMMAS_SQL,
    LOAD_SENTIMENT_LEXICON_SQL,
    READ_UNQUOTED_TEXTS_SQL,
    RECOVER_UNQUOTED_TEXTS_SQL,
)
from threadpulse.queries.keywords_sql import KEYWORD_CTES, POST_TEXTS_CTE

MODIFIER_FACTOR_EXPR = """
CASE lag(label) OVER reach WHEN 'increment' THEN 2 WHEN 'decrement' THEN 0.5 WHEN 'revert' THEN -1
     ELSE 1 END::DOUBLE"""
CONTRIBUTION_EXPR = (
    "CASE label WHEN 'positive' THEN factor WHEN 'negative' THEN -factor ELSE 0 END"
)

SENTIMENT_CTES = f"""{KEYWORD_CTES},
lexicon AS ({LOAD_SENTIMENT_LEXICON_SQL}),
meanings AS (
    SELECT term, coalesce(forms.lemma, term) AS lemma, label
    FROM (SELECT DISTINCT term FROM tokens)
    LEFT JOIN ({LOAD_LEMMAS_SQL}) forms ON form = term
    LEFT JOIN lexicon ON word = coalesce(forms.lemma, term)
),
keyword_words AS (
    SELECT id, rank, word_pos, term AS word, lemma, label, {MODIFIER_FACTOR_EXPR} AS factor,
           {CONTRIBUTION_EXPR} AS contribution
    FROM (
        SELECT id, rank, (generate_subscripts(words, 1) - 1)::INT AS word_pos, unnest(words) AS term
        FROM keywords
    ) JOIN meanings USING (term)
    WINDOW reach AS (PARTITION BY id, rank ORDER BY word_pos)
),
scores AS (SELECT id, sum(contribution) AS result_score_double FROM keyword_words GROUP BY id),
text_words AS (
    SELECT id, {MODIFIER_FACTOR_EXPR} AS factor, {CONTRIBUTION_EXPR} AS contribution
    FROM tokens JOIN meanings USING (term)
    WINDOW reach AS (PARTITION BY id, sent_id, chunk_id ORDER BY pos)
),
text_scores AS (
    SELECT id, count(contribution) AS n_tokens, count(*) FILTER (contribution > 0) AS n_positive,
           count(*) FILTER (contribution < 0) AS n_negative, sum(contribution) AS score
    FROM texts LEFT JOIN text_words USING (id) GROUP BY id
)"""

POST_SENTIMENT_WITH_CLAUSE = f"""
WITH RECURSIVE {POST_TEXTS_CTE}, {SENTIMENT_CTES},
site_posts AS (
    FROM post_texts LEFT JOIN scores ON id = post_id WHERE contains(link, 'old.forum')
)"""

LISTED_POSTS_WITH_CLAUSE = f"""
WITH texts AS (
    SELECT struct_pack(run_date, forum, link) AS id, * FROM ({POST_COMMENT_TEXTS_SQL})
    WHERE contains(link, 'old.forum')
), {SENTIMENT_CTES}"""

SCORE_KEYWORD_SENTIMENT_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE}
SELECT post_id, result_score_double,
       CASE WHEN result_score_double >= 0 THEN 'positive'
            WHEN result_score_double < 0 THEN 'negative' END AS sentiment
FROM site_posts
"""

KEYWORD_WORD_POLARITY_SQL = (
    f"{POST_SENTIMENT_WITH_CLAUSE} SELECT * RENAME (id AS post_id) FROM keyword_words"
)

ANNOTATE_POSTS_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE},
words AS (
    SELECT id, list(token ORDER BY sent_id, pos) AS own, list(lemma ORDER BY sent_id, pos) AS roots
    FROM tokens JOIN meanings USING (term) GROUP BY id
)
SELECT id AS post_id, link, coalesce(parts, []) AS sentences, coalesce(own, []) AS tokens,
       coalesce(roots, []) AS lemmas, coalesce(best, []) AS keywords,
       CASE WHEN result_score_double >= 0 THEN 'positive'
            WHEN result_score_double < 0 THEN 'negative' END AS sentiment
FROM (SELECT post_id AS id, link FROM post_texts)
LEFT JOIN (SELECT id, list(sentence ORDER BY sent_id) AS parts FROM sentences GROUP BY 1) USING (id)
LEFT JOIN (SELECT id, list(keyword ORDER BY rank) AS best FROM keywords GROUP BY 1) USING (id)
LEFT JOIN words USING (id) LEFT JOIN scores USING (id)
"""

FIRST_KEYWORD_REPORT_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE}
SELECT post_id, run_date, link, keyword AS first_keyword, own_score AS result_score_double,
       site_posts.result_score_double AS all_keywords_score
FROM site_posts JOIN keywords USING (id)
JOIN (SELECT id, rank, sum(contribution) AS own_score FROM keyword_words GROUP BY ALL)
    USING (id, rank)
WHERE rank = 1 AND own_score > 0
"""

FULL_TEXT_SENTIMENT_SQL = (
    f"{POST_SENTIMENT_WITH_CLAUSE} SELECT * RENAME (id AS post_id) FROM text_scores"
)

THREAD_SENTIMENT_SQL = f"""
WITH texts AS (
    SELECT struct_pack(run_date, forum, link, pos) AS id, body AS text FROM ({PRESENT_COMMENTS_SQL})
), {SENTIMENT_CTES}
SELECT run_date, forum, link, count(*) AS n_comments, count(*) FILTER (score > 0) AS n_positive,
       count(*) FILTER (score < 0) AS n_negative, sum(score) AS total_score,
       first(pos ORDER BY score DESC, pos) AS best_pos, max(score) AS best_score
FROM (SELECT unnest(id), coalesce(score, 0) AS score FROM text_scores) GROUP BY ALL
"""

FORUM_DAILY_POSITIVITY_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE}
SELECT *, n_positive / n_posts AS positive_share,
       sum(n_positive) OVER last_week / sum(n_posts) OVER last_week AS week_share
FROM (
    SELECT run_date, forum, count(*) AS n_posts, count(result_score_double) AS n_scored,
           count(*) FILTER (result_score_double > 0) AS n_positive,
           avg(result_score_double) AS mean_score
    FROM site_posts GROUP BY ALL
)
WINDOW last_week AS (PARTITION BY forum ORDER BY run_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

FORUM_MOOD_SHIFTS_SQL = f"""
WITH days AS ({FORUM_DAILY_POSITIVITY_SQL}),
compared AS (
    SELECT this.*, sum(earlier.n_posts) AS prior_n, sum(earlier.n_positive) AS prior_positive
    FROM days this JOIN days earlier
        ON earlier.forum = this.forum AND this.run_date - earlier.run_date BETWEEN 1 AND 7
    GROUP BY ALL
),
outcomes AS (
    SELECT *,
        unnest(generate_series(greatest(total - prior_n, 0)::BIGINT, least(total, n_posts))) AS k
    FROM (SELECT *, (n_positive + prior_positive)::BIGINT AS total FROM compared)
),
chances AS (
    SELECT *, exp(min(cost) OVER (PARTITION BY run_date, forum) - cost) AS chance
    FROM (
        SELECT *, lgamma(k + 1) + lgamma(n_posts - k + 1) + lgamma(total - k + 1)
                  + lgamma(prior_n - total + k + 1) AS cost
        FROM outcomes
    )
),
tested AS (
    SELECT run_date, forum, n_posts, positive_share, prior_positive / prior_n AS prior_share,
           least(1, 2 / sum(chance) * least(
               sum(chance) FILTER (k <= n_positive), sum(chance) FILTER (k >= n_positive)
           )) AS p_value
    FROM chances GROUP BY ALL
)
SELECT *,
    if(round(p_value, 9) < 0.05, if(positive_share > prior_share, 'up', 'down'), NULL) AS shift
FROM tested
"""

KEYWORD_SENTIMENT_PROFILE_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE}
SELECT keyword, count(*) AS n_posts, count(*) FILTER (result_score_double > 0) AS n_positive,
       count(*) FILTER (result_score_double < 0) AS n_negative,
       avg(result_score_double) AS mean_score, count(DISTINCT forum) AS n_forums,
       min(run_date) AS first_date, max(run_date) AS last_date,
       first(post_id ORDER BY result_score_double DESC, post_id) AS best_post_id
FROM site_posts JOIN keywords USING (id) GROUP BY keyword
"""

TOP_ATTENTION_POSTS_SQL = f"""{LISTED_POSTS_WITH_CLAUSE}
SELECT run_date, forum, row_number() OVER (
           PARTITION BY run_date, forum
           ORDER BY shown_comments DESC NULLS LAST, result_score_double DESC, link
       )::INT AS rank, link, shown_comments, result_score_double, best AS keywords
FROM texts JOIN scores USING (id)
JOIN (SELECT id, list(keyword ORDER BY rank) AS best FROM keywords GROUP BY id) USING (id)
JOIN ({ELIGIBLE_LINKS_SQL}) USING (run_date, forum, link)
WHERE result_score_double > 0 QUALIFY rank <= 3
"""

EVALUATE_SCORE_VARIANTS_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE},
variants AS (SELECT 'top_' || range AS variant FROM range(1, 8) UNION ALL SELECT 'full_text'),
predicted_positive AS (
    SELECT 'top_' || k AS variant, id
    FROM (SELECT *, unnest(range(rank, 8)) AS k FROM keyword_words)
    GROUP BY k, id HAVING sum(contribution) > 0
    UNION ALL SELECT 'full_text', id FROM text_scores WHERE score > 0
),
confusion AS (
    SELECT variant, count(*) FILTER (verdict = 1) AS tp, count(*) FILTER (verdict = 0) AS fp,
           (SELECT count(*) FROM post_texts WHERE verdict = 1) - tp AS fn,
           (SELECT count(*) FROM post_texts WHERE verdict = 0) - fp AS tn
    FROM variants LEFT JOIN predicted_positive USING (variant) LEFT JOIN post_texts ON id = post_id
    GROUP BY variant
)
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall FROM confusion
"""

LEXICON_GAPS_SQL = rf"""{POST_SENTIMENT_WITH_CLAUSE}
SELECT lemma, count(DISTINCT id) AS n_posts, count(*) AS n_occurrences,
       count(DISTINCT id) FILTER (
           id NOT IN (SELECT id FROM keyword_words WHERE label IN ('positive', 'negative'))
       ) AS n_unscored_posts,
       list(DISTINCT word ORDER BY word) AS forms
FROM keyword_words
WHERE label IS NULL AND regexp_matches(word, '\pL') AND word NOT IN (FROM stop_words)
GROUP BY lemma
"""

TRUNCATION_IMPACT_SQL = f"""
WITH records AS ({RECOVER_UNQUOTED_TEXTS_SQL}),
texts AS (
    SELECT struct_pack(file_name, line_no, is_cut := false) AS id, text FROM records
    UNION ALL
    SELECT struct_pack(file_name, line_no, is_cut := true), text FROM ({READ_UNQUOTED_TEXTS_SQL})
), {SENTIMENT_CTES}
SELECT file_name, line_no, link, full_score, cut_score,
       CASE WHEN full_score > 0 AND cut_score > 0 THEN 'both' WHEN full_score > 0 THEN 'missed'
            WHEN cut_score > 0 THEN 'spurious' ELSE 'neither' END AS outcome
FROM records LEFT JOIN (
    SELECT id.file_name, id.line_no, max(result_score_double) FILTER (NOT id.is_cut) AS full_score,
           max(result_score_double) FILTER (id.is_cut) AS cut_score
    FROM scores GROUP BY ALL
) USING (file_name, line_no)
WHERE contains(link, 'old.forum')
"""

COMMENT_DEPTH_IMPACT_SQL = f"""
WITH texts AS (
    SELECT struct_pack(run_date, forum, link, depth) AS id,
           array_to_string(comments[:depth], ' ') AS text
    FROM (SELECT *, unnest([1, 2, 4, 8]) AS depth FROM ({POST_COMMENT_TEXTS_SQL}))
    WHERE contains(link, 'old.forum')
), {SENTIMENT_CTES},
reported AS (
    SELECT id.depth, bool_or(id.depth = 8) OVER post AS is_usual
    FROM scores WHERE result_score_double > 0
    WINDOW post AS (PARTITION BY id.run_date, id.forum, id.link)
)
SELECT depth, count(is_usual) AS n_reported,
       (SELECT count(*) FROM reported WHERE depth = 8) - count(*) FILTER (is_usual) AS n_missed,
       count(*) FILTER (NOT is_usual) AS n_spurious
FROM (SELECT unnest([1, 2, 4, 8]) AS depth) LEFT JOIN reported USING (depth) GROUP BY depth
"""
