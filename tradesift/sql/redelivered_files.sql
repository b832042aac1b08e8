WITH picked AS (
    SELECT file_name FROM inbox_files WHERE suffix(file_name, '.jsonl')
), content AS (
    SELECT l.file_name, count(*) AS lines,
           string_agg(CAST(l.line_no AS VARCHAR) || ':' || regexp_replace(l.line_text, '\r$', ''), chr(10) ORDER BY l.line_no) AS body
    FROM feed_lines l JOIN picked p USING (file_name)
    GROUP BY l.file_name
), firsts AS (
    SELECT body, min(file_name) AS original FROM content GROUP BY body
)
SELECT c.file_name, f.original, CAST(c.lines AS BIGINT) AS lines
FROM content c JOIN firsts f USING (body)
WHERE c.file_name <> f.original
