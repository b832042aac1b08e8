WITH v AS (
    SELECT count(*) FILTER (WHERE trade_status = 'ACTIVE') AS a,
           count(*) FILTER (WHERE trade_status = 'EXPIRED') AS e
    FROM current_trades
), r AS (SELECT count(*) AS r FROM rejection_log),
k AS (SELECT a, e, r, a + e + r AS total FROM v, r)
SELECT status, CAST(cnt AS BIGINT) AS count,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * cnt / total END AS pct
FROM (
    SELECT 'Active' AS status, a AS cnt, total FROM k
    UNION ALL SELECT 'Expired', e, total FROM k
    UNION ALL SELECT 'Rejected', r, total FROM k
)
