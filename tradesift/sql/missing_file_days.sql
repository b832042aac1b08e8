WITH days AS (
    SELECT CAST(d AS DATE) AS missing_day FROM range(DATE '2026-07-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)
), named AS (
    SELECT file_name, status, try_strptime(regexp_extract(file_name, '^trades_([0-9]{8})T', 1), '%Y%m%d')::DATE AS day
    FROM load_manifest
)
SELECT missing_day,
       CAST((SELECT count(DISTINCT file_name) FROM named n WHERE n.day = d.missing_day AND n.status = 'QUARANTINED') AS BIGINT) AS quarantined_files
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.day = d.missing_day AND n.status = 'LOADED')
