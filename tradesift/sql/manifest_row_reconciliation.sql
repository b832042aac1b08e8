WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name
                                 ORDER BY recorded_at DESC, (status = 'LOADED') DESC, rows_loaded DESC) AS rn
    FROM load_manifest
), latest AS (SELECT * FROM ranked WHERE rn = 1),
ever AS (SELECT DISTINCT file_name FROM load_manifest WHERE status = 'LOADED'),
present AS (SELECT source_file_name AS file_name, count(*) AS table_rows FROM trade_messages GROUP BY 1)
SELECT l.file_name, CAST(l.rows_loaded AS BIGINT) AS manifest_rows, CAST(coalesce(p.table_rows, 0) AS BIGINT) AS table_rows
FROM latest l LEFT JOIN present p USING (file_name)
WHERE l.status = 'LOADED' AND l.rows_loaded IS DISTINCT FROM coalesce(p.table_rows, 0)
UNION ALL
SELECT p.file_name, CAST(NULL AS BIGINT), CAST(p.table_rows AS BIGINT)
FROM present p
WHERE p.file_name NOT IN (SELECT file_name FROM ever)
