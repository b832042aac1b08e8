SELECT CAST(rejected_at AS DATE) AS day, rejection_reason,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT trade_id) AS BIGINT) AS distinct_trades
FROM rejection_log
GROUP BY 1, 2
