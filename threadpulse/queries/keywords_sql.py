"""DuckDB SQL equivalents of the queries in `queries.keywords`.

The ``*_CTES`` constants are WITH clause fragments that build on a ``texts(id, text)`` CTE.
"""

from threadpulse.queries.crawl_sql import PRESENT_COMMENTS_SQL

POST_TEXTS_CTE = "texts AS (SELECT post_id AS id, text FROM post_texts)"

TOKEN_CTES = r"""
pieces AS (
    SELECT id, unnest(found) AS piece, generate_subscripts(found, 1) AS nth
    FROM (SELECT id, regexp_extract_all(text, '[^.!?\n]+[.!?]*') AS found FROM texts)
),
sentences AS (
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY nth) - 1)::INT AS sent_id,
           trim(piece, ' ') AS sentence
    FROM pieces WHERE trim(piece, ' ') <> ''
),
symbols AS (
    SELECT id, sent_id, unnest(found) AS token, generate_subscripts(found, 1) AS nth
    FROM (SELECT *, regexp_extract_all(sentence, '[\p{L}\p{N}]+|[(),]') AS found FROM sentences)
),
tokens AS (
    SELECT id, sent_id, (row_number() OVER sentence - 1)::INT AS pos,
           (nth - row_number() OVER sentence)::INT AS chunk_id, token, lower(token) AS term
    FROM symbols WHERE token NOT IN ('(', ')', ',')
    WINDOW sentence AS (PARTITION BY id, sent_id ORDER BY nth)
)"""

CONTENT_FLAG_CTE = r"""
marked AS (
    SELECT *, regexp_matches(token, '\p{L}') AND term NOT IN (FROM stop_words) AS is_content
    FROM tokens
)"""

_SCORING_CTES = r"""
linked AS (
    SELECT *, lag(term) OVER chunk AS left_term, lead(term) OVER chunk AS right_term,
           lead(term, 2) OVER chunk AS third_term
    FROM marked WINDOW chunk AS (PARTITION BY id, sent_id, chunk_id ORDER BY pos)
),
terms AS (
    SELECT id, term, is_content, count(*) AS tf,
           count(*) FILTER (length(token) > 1 AND regexp_matches(token, '\p{Lu}')
                            AND NOT regexp_matches(token, '\p{Ll}')) AS tf_acronym,
           count(*) FILTER (pos > 0 AND regexp_matches(token, '^\p{Lu}')) AS tf_capital,
           count(DISTINCT sent_id) AS term_sentences,
           quantile_cont(DISTINCT sent_id, 0.5) AS median_sent,
           count(left_term) AS n_left, count(DISTINCT left_term) AS distinct_left,
           count(right_term) AS n_right, count(DISTINCT right_term) AS distinct_right
    FROM linked GROUP BY ALL
),
totals AS (
    SELECT id, coalesce(n_sentences, 0) AS n_sentences, coalesce(n_tokens, 0) AS n_tokens,
           coalesce(n_terms, 0) AS n_terms, mean_tf, std_tf, max_tf
    FROM texts
    LEFT JOIN (SELECT id, count(*) AS n_sentences FROM sentences GROUP BY id) USING (id)
    LEFT JOIN (SELECT id, count(*) AS n_tokens FROM tokens GROUP BY id) USING (id)
    LEFT JOIN (
        SELECT id, count(*) AS n_terms, avg(tf) AS mean_tf, stddev_pop(tf) AS std_tf,
               max(tf) AS max_tf
        FROM terms WHERE is_content GROUP BY id
    ) USING (id)
),
scored_terms AS (
    SELECT id, term,
           greatest(tf_acronym, tf_capital) / (1 + ln(tf)) AS casing,
           ln(ln(3 + median_sent)) AS "position",
           tf / (mean_tf + std_tf) AS frequency,
           1 + (if(n_left > 0, distinct_left / n_left, 0)
                + if(n_right > 0, distinct_right / n_right, 0)) * tf / max_tf AS relatedness,
           term_sentences / n_sentences AS spread,
           relatedness * "position" / (casing + frequency / relatedness + spread / relatedness)
               AS score
    FROM terms JOIN totals USING (id) WHERE is_content
),
term_pairs AS (
    SELECT id, term, right_term, count(*) / any_value(tf) AS share
    FROM linked JOIN terms USING (id, term) GROUP BY ALL
),
spans AS (
    SELECT id, sent_id, pos, [term] AS words FROM linked
    UNION ALL SELECT id, sent_id, pos, [term, right_term] FROM linked
    UNION ALL SELECT id, sent_id, pos, [term, right_term, third_term] FROM linked
),
candidates AS (
    SELECT p.id, words, array_to_string(words, ' ') AS keyword, tf,
           earliest[1] AS first_sent, earliest[2] AS first_pos,
           CASE len(words)
               WHEN 1 THEN a.score / (tf * (1 + a.score))
               WHEN 2 THEN a.score * z.score / (tf * (1 + (a.score + z.score)))
               ELSE a.score * coalesce(m.score, 2 - am.share * mz.share) * z.score
                    / (tf * (1 + (a.score + coalesce(m.score, am.share * mz.share - 1) + z.score)))
           END AS score
    FROM (
        SELECT id, words, count(*) AS tf, min([sent_id, pos]) AS earliest FROM spans GROUP BY ALL
    ) p
    JOIN scored_terms a ON a.id = p.id AND a.term = words[1]
    JOIN scored_terms z ON z.id = p.id AND z.term = words[-1]
    LEFT JOIN scored_terms m ON m.id = p.id AND m.term = words[2]
    LEFT JOIN term_pairs am ON am.id = p.id AND am.term = words[1] AND am.right_term = words[2]
    LEFT JOIN term_pairs mz ON mz.id = p.id AND mz.term = words[2] AND mz.right_term = words[3]
),
ranked AS (
    SELECT id, keyword, words, score, row_number() OVER (
        PARTITION BY id ORDER BY printf('%.7e', score)::DOUBLE, first_sent, first_pos, len(words)
    )::INT AS rank
    FROM candidates
),
keywords AS (FROM ranked WHERE rank <= 7)"""

KEYWORD_CTES = f"{TOKEN_CTES}, {CONTENT_FLAG_CTE}, {_SCORING_CTES}"

_POST_KEYWORDS_WITH_CLAUSE = f"WITH {POST_TEXTS_CTE}, {KEYWORD_CTES}"

POST_SENTENCES_SQL = (
    f"{_POST_KEYWORDS_WITH_CLAUSE} SELECT * RENAME (id AS post_id) FROM sentences"
)

POST_TOKENS_SQL = (
    f"{_POST_KEYWORDS_WITH_CLAUSE} SELECT * RENAME (id AS post_id) FROM marked"
)

CONTEXT_CHAR_TOKENS_SQL = r"""
WITH pieces AS (
    SELECT post_id, unnest(found) AS piece, generate_subscripts(found, 1) AS nth
    FROM (SELECT post_id, regexp_extract_all(text, '[^ \t\n\v\f\r]+') AS found FROM post_texts)
),
parts AS (
    SELECT post_id, nth, unnest([1, 2, 3]) AS part, unnest([
        regexp_extract(piece, '^[()?!.,]*'),
        trim(piece, '()?!.,'),
        regexp_extract(ltrim(piece, '()?!.,'), '[()?!.,]*$')
    ]) AS token
    FROM pieces
)
SELECT post_id, (row_number() OVER (PARTITION BY post_id ORDER BY nth, part) - 1)::INT AS pos,
       token, part <> 2 AS is_context
FROM parts WHERE token <> ''
"""

TERM_STATISTICS_SQL = f"""{_POST_KEYWORDS_WITH_CLAUSE}
SELECT id AS post_id, term, tf, tf_acronym, tf_capital, term_sentences, median_sent
FROM terms WHERE is_content
"""

POST_TERM_TOTALS_SQL = (
    f"{_POST_KEYWORDS_WITH_CLAUSE} SELECT * RENAME (id AS post_id) FROM totals"
)

TERM_NEIGHBOURS_SQL = f"""{_POST_KEYWORDS_WITH_CLAUSE}
SELECT id AS post_id, term, n_left, distinct_left, n_right, distinct_right
FROM terms WHERE is_content
"""

TERM_SCORES_SQL = (
    f"{_POST_KEYWORDS_WITH_CLAUSE} SELECT * RENAME (id AS post_id) FROM scored_terms"
)

KEYWORD_CANDIDATES_SQL = f"""{_POST_KEYWORDS_WITH_CLAUSE}
SELECT id AS post_id, keyword, tf, first_sent, first_pos, score FROM candidates
"""

TOP_KEYWORDS_SQL = f"{_POST_KEYWORDS_WITH_CLAUSE} SELECT id AS post_id, rank, keyword, score FROM keywords"

DISTINCT_KEYWORDS_SQL = f"""{_POST_KEYWORDS_WITH_CLAUSE},
uses AS (
    FROM (SELECT id, rank, unnest(words) AS term FROM ranked)
    SEMI JOIN scored_terms USING (id, term)
),
outranked AS (
    SELECT id, rank
    FROM uses JOIN (SELECT id, term, min(rank) AS best FROM uses GROUP BY ALL) USING (id, term)
    WHERE best < rank
)
SELECT * RENAME (place AS rank) FROM (
    SELECT id AS post_id, row_number() OVER (PARTITION BY id ORDER BY rank)::INT AS place,
           keyword, score
    FROM ranked ANTI JOIN outranked USING (id, rank) QUALIFY place <= 7
)
"""

EXTRACT_KEYWORDS_SQL = f"""{_POST_KEYWORDS_WITH_CLAUSE}
SELECT post_id, link, coalesce(best, []) AS keywords,
       coalesce(array_to_string(best, ','), '') AS keyword_string, best[1] AS first_keyword
FROM post_texts
LEFT JOIN (SELECT id, list(keyword ORDER BY rank) AS best FROM keywords GROUP BY id) ON id = post_id
WHERE contains(link, 'old.forum')
"""

KEYWORD_ANNOTATIONS_SQL = rf"""{_POST_KEYWORDS_WITH_CLAUSE},
runs AS (
    SELECT id, unnest(found) AS run, generate_subscripts(found, 1) AS nth
    FROM (SELECT id, regexp_extract_all(text, '[\pL\pN]+|[^\pL\pN]+') AS found FROM texts)
),
extents AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY nth) AS number,
           (upto - length(run))::INT AS first_char, (upto - 1)::INT AS last_char
    FROM (SELECT *, sum(length(run)) OVER (PARTITION BY id ORDER BY nth) AS upto FROM runs)
    WHERE regexp_matches(run, '[\pL\pN]')
),
located AS (
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY sent_id, pos) AS number FROM tokens)
    JOIN extents USING (id, number)
),
occurrences AS (
    SELECT k.id, keyword, rank, s.sent_id, a.first_char, z.last_char,
           row_number() OVER (PARTITION BY k.id, keyword ORDER BY a.first_char) = 1 AS is_first
    FROM keywords k
    JOIN spans s ON s.id = k.id AND s.words = k.words
    JOIN located a ON a.id = s.id AND a.sent_id = s.sent_id AND a.pos = s.pos
    JOIN located z ON z.id = s.id AND z.sent_id = s.sent_id AND z.pos = s.pos + len(s.words) - 1
),
lists AS (
    SELECT id,
           list(struct_pack(result := keyword, rank, sent_id, first_char, last_char)
                ORDER BY first_char, last_char) AS annotations,
           list(keyword ORDER BY first_char, last_char) FILTER (is_first) AS unique_keywords
    FROM occurrences GROUP BY id
)
SELECT id AS post_id, coalesce(annotations, []) AS annotations,
       coalesce(unique_keywords, []) AS unique_keywords
FROM texts LEFT JOIN lists USING (id)
"""

POST_KEY_SENTENCES_SQL = f"""{_POST_KEYWORDS_WITH_CLAUSE}
SELECT id AS post_id, sent_id, sentence, count(DISTINCT rank) AS n_keywords
FROM keywords JOIN spans USING (id, words) JOIN sentences USING (id, sent_id)
GROUP BY id, sent_id, sentence
QUALIFY row_number() OVER (PARTITION BY id ORDER BY n_keywords DESC, min(rank), sent_id) = 1
"""

WHOLE_THREAD_KEYWORDS_SQL = f"""
WITH texts AS (
    SELECT struct_pack(run_date, forum, link) AS id, string_agg(body, chr(10) ORDER BY pos) AS text
    FROM ({PRESENT_COMMENTS_SQL}) GROUP BY id
), {KEYWORD_CTES}
SELECT unnest(id), rank, keyword, score FROM keywords
"""

DOCUMENT_KEYWORDS_SQL = rf"""
WITH texts AS (SELECT doc_id AS id, text, lang FROM documents), {TOKEN_CTES},
stops AS (
    SELECT 'en' AS lang, term FROM stop_words
    UNION ALL
    SELECT lang, term
    FROM (SELECT lang, term, count(*) AS n FROM tokens JOIN texts USING (id) GROUP BY lang, term)
    WHERE lang IS DISTINCT FROM 'en'
    QUALIFY row_number() OVER (PARTITION BY lang ORDER BY n DESC, term) <= 30
),
marked AS (
    SELECT tokens.*, regexp_matches(token, '\pL') AND stops.term IS NULL AS is_content
    FROM tokens JOIN texts USING (id)
    LEFT JOIN stops ON stops.term = tokens.term AND stops.lang IS NOT DISTINCT FROM texts.lang
), {_SCORING_CTES}
SELECT id AS doc_id, rank, keyword, score FROM keywords
"""
