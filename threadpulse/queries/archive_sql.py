"""DuckDB SQL reference implementations of `queries.archive`."""

from threadpulse.queries.files_sql import CSV_FIELDS, FILE_NAME_DATE

READ_REPORT_ARCHIVE_SQL = rf"""
SELECT file_name, line_no, {FILE_NAME_DATE} AS run_date, nullif(fields[1], '') AS link,
       CASE WHEN len(fields) = 2 AND regexp_full_match(fields[2], '-?[0-9]+(\.[0-9]+)?')
            THEN fields[2]::DOUBLE END AS result_score_double
FROM (SELECT *, coalesce({CSV_FIELDS}, [line]) AS fields FROM report_lines)
WHERE line_no > 1 AND line <> '' AND run_date IS NOT NULL
"""

AUDIT_REPORT_ARCHIVE_SQL = f"""
WITH days AS (
    SELECT {FILE_NAME_DATE} AS run_date, count(DISTINCT file_name) AS n_files,
           n_files - count(*) FILTER (line_no = 1 AND line = 'link,result_score_double')
               AS n_bad_header
    FROM report_lines WHERE run_date IS NOT NULL GROUP BY run_date
)
SELECT run_date, n_files, n_bad_header, count(line_no) AS n_rows,
       count(line_no) FILTER (
           link IS NULL OR NOT contains(link, 'old.forum') OR NOT contains(link, '/comments/')
           OR NOT ends_with(link, '?sort=top')
       ) AS n_bad_link,
       count(line_no) FILTER (coalesce(result_score_double, 0) <= 0) AS n_bad_score,
       count(link) - count(DISTINCT link) AS n_repeated,
       greatest(n_bad_header, n_bad_link, n_bad_score, n_repeated) = 0 AS passed
FROM days LEFT JOIN ({READ_REPORT_ARCHIVE_SQL}) USING (run_date)
GROUP BY run_date, n_files, n_bad_header
"""

_REPORTED_CTE = f"""
reported AS (
    SELECT run_date, link, max(result_score_double) AS score FROM ({READ_REPORT_ARCHIVE_SQL})
    WHERE link IS NOT NULL AND result_score_double > 0 GROUP BY ALL
)"""

REPORT_PREVIEW_SQL = f"""
WITH {_REPORTED_CTE}
SELECT row_number() OVER (ORDER BY score DESC, run_date DESC, link)::INT AS rank, run_date, link,
       score AS result_score_double
FROM reported QUALIFY rank <= 200
"""

REPORTED_LINK_STREAKS_SQL = f"""
WITH {_REPORTED_CTE},
starts AS (
    SELECT link, run_date AS first_date FROM reported
    ANTI JOIN (SELECT link, run_date + 1 AS run_date FROM reported) USING (link, run_date)
)
SELECT reported.link, first_date, max(run_date) AS last_date, count(*) AS n_days,
       max(score) AS best_score
FROM reported ASOF JOIN starts ON reported.link = starts.link AND run_date >= first_date
GROUP BY ALL HAVING n_days >= 2
"""
