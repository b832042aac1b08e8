SELECT 'classification' AS table_name, 'disposition' AS column_name, disposition AS value, CAST(count(*) AS BIGINT) AS rows
FROM classified
WHERE disposition NOT IN ('VALID_CURRENT', 'SUPERSEDED_SAME_VERSION', 'REJECTED_LOWER_VERSION',
                          'REJECTED_INVALID_NOTIONAL', 'REJECTED_INVALID_CURRENCY',
                          'REJECTED_INVALID_DATES', 'REJECTED_PAST_MATURITY')
GROUP BY disposition
UNION ALL
SELECT 'current_trades', 'trade_status', trade_status, count(*)
FROM current_trades
WHERE trade_status NOT IN ('ACTIVE', 'EXPIRED')
GROUP BY trade_status
