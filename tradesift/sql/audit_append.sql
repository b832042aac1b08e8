WITH rejected AS (
    SELECT trade_id, version, trade_date, maturity_date, counterparty, instrument_type, notional,
           currency, price, status AS booking_status, source_system, event_timestamp,
           source_file_name, loaded_at, disposition AS rejection_reason,
           TIMESTAMP '2027-01-01 07:00:00' AS rejected_at
    FROM classified
    WHERE disposition LIKE 'REJECTED\_%' ESCAPE '\'
)
SELECT * FROM rejected r
WHERE NOT EXISTS (
    SELECT 1 FROM rejection_log l
    WHERE l.trade_id = r.trade_id AND l.version = r.version AND l.source_file_name = r.source_file_name
)
