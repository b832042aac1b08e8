WITH fresh AS (
    SELECT trade_id, version, trade_date, maturity_date, counterparty, instrument_type, notional,
           currency, price, status AS booking_status, source_system, event_timestamp,
           source_file_name, loaded_at,
           CASE WHEN maturity_date < DATE '2027-01-01' THEN 'EXPIRED' ELSE 'ACTIVE' END AS trade_status
    FROM classified WHERE disposition = 'VALID_CURRENT'
)
SELECT coalesce(o.trade_id, n.trade_id) AS trade_id,
       CASE WHEN o.loaded_at IS NOT NULL THEN o.version ELSE n.version END AS version,
       CASE WHEN n.loaded_at IS NULL THEN 'REMOVED'
            WHEN o.loaded_at IS NULL THEN 'ADDED'
            ELSE 'CHANGED' END AS change
FROM current_trades o
FULL OUTER JOIN fresh n
  ON o.trade_id IS NOT DISTINCT FROM n.trade_id AND o.version IS NOT DISTINCT FROM n.version
WHERE o.loaded_at IS NULL OR n.loaded_at IS NULL
   OR o.trade_date IS DISTINCT FROM n.trade_date OR o.maturity_date IS DISTINCT FROM n.maturity_date
   OR o.counterparty IS DISTINCT FROM n.counterparty OR o.instrument_type IS DISTINCT FROM n.instrument_type
   OR o.notional IS DISTINCT FROM n.notional OR o.currency IS DISTINCT FROM n.currency
   OR o.price IS DISTINCT FROM n.price OR o.booking_status IS DISTINCT FROM n.booking_status
   OR o.source_system IS DISTINCT FROM n.source_system OR o.event_timestamp IS DISTINCT FROM n.event_timestamp
   OR o.source_file_name IS DISTINCT FROM n.source_file_name OR o.loaded_at IS DISTINCT FROM n.loaded_at
   OR o.trade_status IS DISTINCT FROM n.trade_status
