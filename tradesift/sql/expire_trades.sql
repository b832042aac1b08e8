SELECT trade_id, version, trade_date, maturity_date, counterparty, instrument_type, notional,
       currency, price, booking_status, source_system, event_timestamp, source_file_name, loaded_at,
       CASE WHEN maturity_date < DATE '2027-01-01' AND trade_status <> 'EXPIRED' THEN 'EXPIRED'
            ELSE trade_status END AS trade_status,
       processed_at
FROM current_trades
