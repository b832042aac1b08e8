SELECT trade_id, version, trade_date, maturity_date, counterparty, instrument_type, notional, currency,
       price, status, source_system, event_timestamp, source_file_name, loaded_at,
       CAST(count(*) AS BIGINT) AS copies
FROM trade_messages
GROUP BY ALL
HAVING count(*) > 1
