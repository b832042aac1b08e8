WITH touched AS (
    SELECT DISTINCT trade_id FROM trade_messages WHERE loaded_at >= TIMESTAMP '2026-12-31 07:00:00'
),
fresh AS (
    SELECT trade_id, version, trade_date, maturity_date, counterparty, instrument_type, notional,
           currency, price, status AS booking_status, source_system, event_timestamp,
           source_file_name, loaded_at,
           CASE WHEN maturity_date < DATE '2027-01-01' THEN 'EXPIRED' ELSE 'ACTIVE' END AS trade_status,
           TIMESTAMP '2027-01-01 07:00:00' AS processed_at
    FROM classified c
    WHERE disposition = 'VALID_CURRENT'
      AND EXISTS (SELECT 1 FROM touched t WHERE t.trade_id IS NOT DISTINCT FROM c.trade_id)
)
SELECT * FROM current_trades c
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.trade_id IS NOT DISTINCT FROM c.trade_id)
UNION ALL
SELECT * FROM fresh
