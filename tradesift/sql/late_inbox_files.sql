WITH named AS (
    SELECT file_name, modified_at,
           try_strptime(regexp_extract(file_name, '^trades_([0-9]{8}T[0-9]{6})', 1), '%Y%m%dT%H%M%S') AS named_at
    FROM inbox_files
)
SELECT file_name, CAST(named_at AS TIMESTAMP) AS named_at, modified_at,
       CAST(floor(epoch_us(modified_at - named_at) / 3600000000) AS BIGINT) AS hours_late
FROM named
WHERE named_at IS NOT NULL AND modified_at > named_at + INTERVAL 24 HOUR
