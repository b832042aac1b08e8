SELECT trade_id, version, trade_date, maturity_date, counterparty, instrument_type, notional,
       currency, price, status AS booking_status, source_system, event_timestamp,
       source_file_name, loaded_at,
       CASE WHEN maturity_date < DATE '2027-01-01' THEN 'EXPIRED' ELSE 'ACTIVE' END AS trade_status,
       TIMESTAMP '2027-01-01 07:00:00' AS processed_at
FROM classified
WHERE disposition = 'VALID_CURRENT'
