SELECT trade_id, version, source_file_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT rejection_reason) AS BIGINT) AS reasons,
       min(rejected_at) AS first_rejected_at, max(rejected_at) AS last_rejected_at
FROM rejection_log
GROUP BY trade_id, version, source_file_name
HAVING count(*) > 1
