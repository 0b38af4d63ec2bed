"""DuckDB SQL equivalents of the queries in `queries.jobs`, except those that parse HTML."""

from threadpulse.queries.archive_sql import READ_REPORT_ARCHIVE_SQL
from threadpulse.queries.files_sql import FLATTEN_COMMENT_FILES_SQL, FILE_NAME_DATE
from threadpulse.queries.learning_sql import LEARNED_SENTIMENT_LEXICON_SQL
from threadpulse.queries.sentiment_sql import (
    CONTRIBUTION_EXPR,
    MODIFIER_FACTOR_EXPR,
    LISTED_POSTS_WITH_CLAUSE,
    POST_SENTIMENT_WITH_CLAUSE,
    SENTIMENT_CTES,
)

PREPARE_POST_TEXTS_SQL = f"""
SELECT file_id, forum, link, run_date, nullif(string_agg(body, ' ' ORDER BY pos), '') AS text
FROM ({FLATTEN_COMMENT_FILES_SQL}) WHERE link IS NOT NULL GROUP BY ALL
"""

REPORT_POSITIVE_POSTS_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE}
SELECT post_id, run_date, link, result_score_double FROM site_posts WHERE result_score_double > 0
"""

INSIGHT_RUN_SQL = f"""
WITH texts AS (
    SELECT struct_pack(file_id, forum, link, run_date) AS id, text FROM ({PREPARE_POST_TEXTS_SQL})
    WHERE contains(link, 'old.forum')
), {SENTIMENT_CTES}
SELECT unnest(id), result_score_double FROM scores WHERE result_score_double > 0
"""

REPORT_FROM_COMMENT_ROWS_SQL = f"""{LISTED_POSTS_WITH_CLAUSE}
SELECT run_date, forum, link, len(comments)::INT AS n_comments, result_score_double
FROM texts JOIN scores USING (id) WHERE result_score_double > 0
"""

RERUN_OVERWRITE_REPORTS_SQL = f"""
SELECT run_date, link, result_score_double, 'archive' AS origin FROM ({READ_REPORT_ARCHIVE_SQL})
WHERE result_score_double > 0 AND run_date NOT IN (SELECT run_date FROM post_texts)
UNION ALL
SELECT run_date, link, result_score_double, 'rerun' FROM ({REPORT_POSITIVE_POSTS_SQL})
"""

BACKFILL_MISSING_REPORTS_SQL = f"""
SELECT * FROM ({INSIGHT_RUN_SQL})
ANTI JOIN (SELECT {FILE_NAME_DATE} AS run_date FROM report_lines) USING (run_date)
"""

LATEST_DAY_REPORT_SQL = f"""
SELECT file_id, forum, link, run_date, strftime(run_date, '%d_%m_%y') AS day_label,
       result_score_double
FROM ({INSIGHT_RUN_SQL})
WHERE run_date = (
    SELECT {FILE_NAME_DATE} AS named_day FROM comment_files WHERE named_day IS NOT NULL
    ORDER BY written_at DESC, file_id DESC LIMIT 1
)
"""

UPSERT_POST_REGISTRY_SQL = """
SELECT link, min(run_date) OVER same AS first_date, run_date AS last_date,
       count(DISTINCT run_date) OVER same AS n_days, min(pos) OVER same AS best_pos,
       forum, pos AS last_pos, caption
FROM post_links WHERE link IS NOT NULL
WINDOW same AS (PARTITION BY link)
QUALIFY row_number() OVER (same ORDER BY run_date DESC, seen_at DESC, pos DESC, forum DESC) = 1
"""

RESCORE_AFTER_LEXICON_UPDATE_SQL = f"""{POST_SENTIMENT_WITH_CLAUSE},
relabelled AS (
    SELECT id, rank, word_pos, coalesce(known.label, learned.label) AS label
    FROM keyword_words known LEFT JOIN ({LEARNED_SENTIMENT_LEXICON_SQL}) learned USING (lemma)
),
new_scores AS (
    SELECT id, sum({CONTRIBUTION_EXPR}) AS new_score
    FROM (
        SELECT *, {MODIFIER_FACTOR_EXPR} AS factor FROM relabelled
        WINDOW reach AS (PARTITION BY id, rank ORDER BY word_pos)
    ) GROUP BY id
)
SELECT post_id, run_date, link, result_score_double AS old_score, new_score,
       CASE WHEN old_score <= 0 THEN 'added' WHEN new_score <= 0 THEN 'withdrawn'
            WHEN old_score <> new_score THEN 'rescored' ELSE 'kept' END AS change
FROM site_posts JOIN new_scores USING (id) WHERE old_score > 0 OR new_score > 0
"""
