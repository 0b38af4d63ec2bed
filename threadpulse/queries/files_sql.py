"""DuckDB SQL equivalents of the queries in `queries.files`."""

# SQL expressions that expect the columns ``file_name`` and ``line``.
FILE_NAME_DATE = r"""
CASE WHEN regexp_matches(file_name, '^\d\d_\d\d_\d\d')
     THEN try_strptime(file_name[1:6] || '20' || file_name[7:8], '%d_%m_%Y')::DATE END"""

_CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|),'
CSV_FIELDS = f"""
CASE WHEN regexp_full_match(line || ',', '(?:{_CSV_FIELD})+') THEN list_transform(
    regexp_extract_all(line || ',', '{_CSV_FIELD}', 1),
    lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
) END"""

WHITESPACE_CHARS = r"E' \t\n\f\r' || chr(11)"

READ_LINK_SHEETS_SQL = f"""
SELECT * FROM (
    SELECT file_name, line_no, (generate_subscripts(fields, 1) - 2)::INT AS pos, run_date,
           fields[1] AS forum, unnest(fields) AS link
    FROM (SELECT *, {FILE_NAME_DATE} AS run_date, {CSV_FIELDS} AS fields FROM link_lines)
)
WHERE line_no > 1 AND run_date IS NOT NULL AND forum <> '' AND pos >= 0 AND link <> ''
"""

LINKS_WIDE_SQL = f"""
SELECT run_date, forum, pos // 25 AS band,
       {", ".join(f"max(link) FILTER (pos % 25 = {i}) AS link_{i}" for i in range(25))}
FROM post_links WHERE link IS NOT NULL AND pos >= 0 GROUP BY ALL
"""

COMMENT_FILE_CTES = f"""
versions AS (
    SELECT file_id, {FILE_NAME_DATE} AS run_date, if(json_valid(body), body, 'null')::JSON AS document,
           row_number() OVER (PARTITION BY file_name ORDER BY written_at DESC, file_id DESC) = 1
               AS is_newest
    FROM comment_files
),
file_forums AS (
    SELECT file_id, member.key AS forum, member.value
    FROM versions, json_each(document) member
    QUALIFY row_number() OVER (PARTITION BY file_id, forum ORDER BY member.id DESC) = 1
),
file_posts AS (
    SELECT file_id, forum, member.key AS link, member.value
    FROM file_forums, json_each(file_forums.value) member
    QUALIFY row_number() OVER (PARTITION BY file_id, forum, link ORDER BY member.id DESC) = 1
),
file_comments AS (
    SELECT file_id, forum, link, try_cast(member.key AS INT) + 1 AS pos, member.value,
           member.value ->> '$' AS body
    FROM file_posts, json_each(file_posts.value) member
),
files AS (
    SELECT file_id, run_date,
           CASE WHEN NOT is_newest THEN 'superseded'
                WHEN run_date IS NULL OR json_type(document) <> 'OBJECT' OR file_id IN (
                    SELECT file_id FROM file_forums WHERE json_type(value) <> 'OBJECT'
                    UNION SELECT file_id FROM file_posts WHERE json_type(value) <> 'ARRAY'
                    UNION SELECT file_id FROM file_comments WHERE json_type(value) <> 'VARCHAR'
                ) THEN 'invalid'
                ELSE 'ok' END AS status
    FROM versions
)"""

FLATTEN_COMMENT_FILES_SQL = f"""
WITH {COMMENT_FILE_CTES}
SELECT file_id, run_date, forum, link, pos, body
FROM files JOIN file_forums USING (file_id)
LEFT JOIN file_posts USING (file_id, forum)
LEFT JOIN file_comments USING (file_id, forum, link)
WHERE status = 'ok'
"""

AUDIT_COMMENT_FILES_SQL = f"""
WITH {COMMENT_FILE_CTES}
SELECT * FROM files LEFT JOIN (
    SELECT file_id,
           (SELECT count(*) FROM file_forums WHERE file_id = ok.file_id) AS n_forums,
           (SELECT count(*) FROM file_posts WHERE file_id = ok.file_id) AS n_posts,
           (SELECT count(*) FROM file_comments WHERE file_id = ok.file_id) AS n_comments
    FROM files ok WHERE status = 'ok'
) USING (file_id)
"""

READ_UNQUOTED_TEXTS_SQL = f"""
SELECT file_name, line_no, {FILE_NAME_DATE} AS run_date, split_part(line, ',', 1) AS link,
       nullif(split_part(line, ',', 2), '') AS text
FROM text_lines WHERE line_no > 1 AND contains(link, 'old.forum')
"""

RECOVER_UNQUOTED_TEXTS_SQL = rf"""
WITH marked AS (
    SELECT *, strpos(line, '?sort=top,') AS found,
           found > 0 AND regexp_full_match(line[1:found], 'https://[^ \t]*') AS is_start
    FROM text_lines WHERE line_no > 1
),
assigned AS (
    SELECT *, max(line_no) FILTER (is_start) OVER (PARTITION BY file_name ORDER BY line_no) AS start
    FROM marked
)
SELECT file_name, start AS line_no, {FILE_NAME_DATE} AS run_date,
       max(line[1:found + 8]) FILTER (is_start) AS link,
       nullif(string_agg(if(is_start, line[found + 10:], line), chr(10) ORDER BY a.line_no), '')
           AS text,
       count(*) AS n_lines
FROM assigned a WHERE start IS NOT NULL GROUP BY file_name, start
"""

TEXT_CSV_ROUND_TRIP_SQL = "SELECT post_id, run_date, link, text FROM post_texts"

LEMMA_ENTRIES_SQL = f"""
FROM (
    SELECT line_no, lower(trim(split_part(line, '->', 1), {WHITESPACE_CHARS})) AS lemma,
           lower(trim(unnest(split(line[strpos(line, '->') + 2:], chr(9))), {WHITESPACE_CHARS})) AS form
    FROM lemma_lines WHERE contains(line, '->')
)
WHERE lemma <> '' AND form <> ''
"""

LEXICON_ENTRIES_SQL = f"""
SELECT line_no, fields[1] AS word, fields[2] AS label FROM (
    SELECT line_no, [lower(trim(field, {WHITESPACE_CHARS})) FOR field IN split(line, ',')] AS fields
    FROM sentiment_lines
)
WHERE len(fields) = 2 AND fields[1] <> ''
  AND fields[2] IN ('positive', 'negative', 'increment', 'decrement', 'revert')
"""

LOAD_LEMMAS_SQL = f"""
SELECT form, arg_max(lemma, line_no) AS lemma FROM ({LEMMA_ENTRIES_SQL}) GROUP BY form
"""

LOAD_SENTIMENT_LEXICON_SQL = f"""
SELECT word, arg_max(label, line_no) AS label FROM ({LEXICON_ENTRIES_SQL}) GROUP BY word
"""
