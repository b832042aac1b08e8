WITH nn AS (
    SELECT 'not_null:trade_messages.trade_id' AS check_name, count(*) FILTER (WHERE trade_id IS NULL) AS failures FROM trade_messages
    UNION ALL SELECT 'not_null:trade_messages.version', count(*) FILTER (WHERE version IS NULL) FROM trade_messages
    UNION ALL SELECT 'not_null:trade_messages.trade_date', count(*) FILTER (WHERE trade_date IS NULL) FROM trade_messages
    UNION ALL SELECT 'not_null:trade_messages.maturity_date', count(*) FILTER (WHERE maturity_date IS NULL) FROM trade_messages
    UNION ALL SELECT 'not_null:trade_messages.notional', count(*) FILTER (WHERE notional IS NULL) FROM trade_messages
    UNION ALL SELECT 'not_null:trade_messages.currency', count(*) FILTER (WHERE currency IS NULL) FROM trade_messages
    UNION ALL SELECT 'not_null:trade_messages.counterparty', count(*) FILTER (WHERE counterparty IS NULL) FROM trade_messages
    UNION ALL SELECT 'not_null:classification.trade_id', count(*) FILTER (WHERE trade_id IS NULL) FROM classified
    UNION ALL SELECT 'not_null:classification.disposition', count(*) FILTER (WHERE disposition IS NULL) FROM classified
    UNION ALL SELECT 'not_null:current_trades.trade_id', count(*) FILTER (WHERE trade_id IS NULL) FROM current_trades
    UNION ALL SELECT 'not_null:current_trades.trade_status', count(*) FILTER (WHERE trade_status IS NULL) FROM current_trades
    UNION ALL SELECT 'not_null:rejection_log.rejection_reason', count(*) FILTER (WHERE rejection_reason IS NULL) FROM rejection_log
    UNION ALL SELECT 'unique:current_trades.trade_id', count(*) FROM (
        SELECT trade_id FROM current_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1)
    UNION ALL SELECT 'accepted_values:classification.disposition', count(DISTINCT disposition) FROM classified
        WHERE disposition NOT IN ('VALID_CURRENT', 'SUPERSEDED_SAME_VERSION', 'REJECTED_LOWER_VERSION',
                                  'REJECTED_INVALID_NOTIONAL', 'REJECTED_INVALID_CURRENCY',
                                  'REJECTED_INVALID_DATES', 'REJECTED_PAST_MATURITY')
    UNION ALL SELECT 'accepted_values:current_trades.trade_status', count(DISTINCT trade_status) FROM current_trades
        WHERE trade_status NOT IN ('ACTIVE', 'EXPIRED')
    UNION ALL SELECT 'dates:current_trades', count(*) FROM current_trades WHERE maturity_date < trade_date
)
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM nn
