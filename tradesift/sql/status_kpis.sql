WITH v AS (
    SELECT count(*) FILTER (WHERE trade_status = 'ACTIVE') AS a,
           count(*) FILTER (WHERE trade_status = 'EXPIRED') AS e,
           coalesce(sum(notional), 0) AS amount
    FROM current_trades
), r AS (SELECT count(*) AS r FROM rejection_log)
SELECT CAST(a AS BIGINT) AS active_trades, CAST(e AS BIGINT) AS expired_trades,
       CAST(r AS BIGINT) AS rejected_messages, CAST(a + e + r AS BIGINT) AS total,
       CAST(amount AS DECIMAL(38,2)) AS total_notional
FROM v, r
