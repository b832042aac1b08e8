SELECT 'trade_messages' AS table_name, 'trade_id' AS column_name, CAST(count(*) FILTER (WHERE trade_id IS NULL) AS BIGINT) AS failures FROM trade_messages
UNION ALL SELECT 'trade_messages', 'version', count(*) FILTER (WHERE version IS NULL) FROM trade_messages
UNION ALL SELECT 'trade_messages', 'trade_date', count(*) FILTER (WHERE trade_date IS NULL) FROM trade_messages
UNION ALL SELECT 'trade_messages', 'maturity_date', count(*) FILTER (WHERE maturity_date IS NULL) FROM trade_messages
UNION ALL SELECT 'trade_messages', 'notional', count(*) FILTER (WHERE notional IS NULL) FROM trade_messages
UNION ALL SELECT 'trade_messages', 'currency', count(*) FILTER (WHERE currency IS NULL) FROM trade_messages
UNION ALL SELECT 'trade_messages', 'counterparty', count(*) FILTER (WHERE counterparty IS NULL) FROM trade_messages
UNION ALL SELECT 'classification', 'trade_id', count(*) FILTER (WHERE trade_id IS NULL) FROM classified
UNION ALL SELECT 'classification', 'disposition', count(*) FILTER (WHERE disposition IS NULL) FROM classified
UNION ALL SELECT 'current_trades', 'trade_id', count(*) FILTER (WHERE trade_id IS NULL) FROM current_trades
UNION ALL SELECT 'current_trades', 'trade_status', count(*) FILTER (WHERE trade_status IS NULL) FROM current_trades
UNION ALL SELECT 'rejection_log', 'rejection_reason', count(*) FILTER (WHERE rejection_reason IS NULL) FROM rejection_log
