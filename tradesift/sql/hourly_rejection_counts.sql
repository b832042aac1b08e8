WITH h AS (
    SELECT date_trunc('hour', rejected_at) AS hour_start, rejection_reason, count(*) AS rejections
    FROM rejection_log
    GROUP BY 1, 2
)
SELECT CAST(hour_start AS TIMESTAMP) AS hour_start, rejection_reason, CAST(rejections AS BIGINT) AS rejections,
       CAST(sum(rejections) OVER (PARTITION BY hour_start) AS BIGINT) AS hour_total,
       sum(rejections) OVER (PARTITION BY hour_start) > 10 AS alert
FROM h
