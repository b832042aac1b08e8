SELECT CAST(count(*) AS BIGINT) AS n
FROM rejection_log
WHERE rejected_at > TIMESTAMP '2026-12-31 07:30:00' - INTERVAL 60 MINUTE
HAVING count(*) > 10
