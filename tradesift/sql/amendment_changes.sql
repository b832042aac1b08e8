WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY trade_id, version
    ORDER BY event_timestamp DESC NULLS FIRST, loaded_at DESC NULLS FIRST, source_file_name DESC NULLS FIRST,
             trade_date DESC NULLS FIRST, maturity_date DESC NULLS FIRST, counterparty DESC NULLS FIRST,
             instrument_type DESC NULLS FIRST, notional DESC NULLS FIRST, currency DESC NULLS FIRST,
             price DESC NULLS FIRST, status DESC NULLS FIRST, source_system DESC NULLS FIRST) AS rn
  FROM trade_messages
  WHERE trade_id IS NOT NULL
), versions AS (
  SELECT *, lag(version) OVER earlier AS previous_version,
         CAST(trade_date AS VARCHAR) AS new_trade_date, CAST(lag(trade_date) OVER earlier AS VARCHAR) AS old_trade_date,
         CAST(maturity_date AS VARCHAR) AS new_maturity_date, CAST(lag(maturity_date) OVER earlier AS VARCHAR) AS old_maturity_date,
         CAST(counterparty AS VARCHAR) AS new_counterparty, CAST(lag(counterparty) OVER earlier AS VARCHAR) AS old_counterparty,
         CAST(instrument_type AS VARCHAR) AS new_instrument_type, CAST(lag(instrument_type) OVER earlier AS VARCHAR) AS old_instrument_type,
         CAST(notional AS VARCHAR) AS new_notional, CAST(lag(notional) OVER earlier AS VARCHAR) AS old_notional,
         CAST(currency AS VARCHAR) AS new_currency, CAST(lag(currency) OVER earlier AS VARCHAR) AS old_currency,
         CAST(price AS VARCHAR) AS new_price, CAST(lag(price) OVER earlier AS VARCHAR) AS old_price,
         CAST(source_system AS VARCHAR) AS new_source_system, CAST(lag(source_system) OVER earlier AS VARCHAR) AS old_source_system
  FROM ranked
  WHERE rn = 1 AND version IS NOT NULL
  WINDOW earlier AS (PARTITION BY trade_id ORDER BY version)
), changes AS (
  SELECT trade_id, version, 'trade_date' AS field, previous_version, old_trade_date AS old_value, new_trade_date AS new_value, loaded_at FROM versions
  UNION ALL
  SELECT trade_id, version, 'maturity_date' AS field, previous_version, old_maturity_date AS old_value, new_maturity_date AS new_value, loaded_at FROM versions
  UNION ALL
  SELECT trade_id, version, 'counterparty' AS field, previous_version, old_counterparty AS old_value, new_counterparty AS new_value, loaded_at FROM versions
  UNION ALL
  SELECT trade_id, version, 'instrument_type' AS field, previous_version, old_instrument_type AS old_value, new_instrument_type AS new_value, loaded_at FROM versions
  UNION ALL
  SELECT trade_id, version, 'notional' AS field, previous_version, old_notional AS old_value, new_notional AS new_value, loaded_at FROM versions
  UNION ALL
  SELECT trade_id, version, 'currency' AS field, previous_version, old_currency AS old_value, new_currency AS new_value, loaded_at FROM versions
  UNION ALL
  SELECT trade_id, version, 'price' AS field, previous_version, old_price AS old_value, new_price AS new_value, loaded_at FROM versions
  UNION ALL
  SELECT trade_id, version, 'source_system' AS field, previous_version, old_source_system AS old_value, new_source_system AS new_value, loaded_at FROM versions
)
SELECT * FROM changes WHERE previous_version IS NOT NULL AND old_value IS DISTINCT FROM new_value
