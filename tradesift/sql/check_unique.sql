SELECT trade_id, CAST(count(*) AS BIGINT) AS rows
FROM current_trades
WHERE trade_id IS NOT NULL
GROUP BY trade_id
HAVING count(*) > 1
