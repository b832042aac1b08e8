WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY trade_id, version
    ORDER BY event_timestamp DESC NULLS FIRST, loaded_at DESC NULLS FIRST, source_file_name DESC NULLS FIRST,
             trade_date DESC NULLS FIRST, maturity_date DESC NULLS FIRST, counterparty DESC NULLS FIRST,
             instrument_type DESC NULLS FIRST, notional DESC NULLS FIRST, currency DESC NULLS FIRST,
             price DESC NULLS FIRST, status DESC NULLS FIRST, source_system DESC NULLS FIRST) AS rn
  FROM trade_messages
  WHERE trade_id IS NOT NULL
), judged AS (
  SELECT *,
         CASE WHEN notional <= 0 THEN 'REJECTED_INVALID_NOTIONAL'
              WHEN currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'INR', 'AUD', 'CHF') THEN 'REJECTED_INVALID_CURRENCY'
              WHEN maturity_date < trade_date THEN 'REJECTED_INVALID_DATES'
              WHEN maturity_date < CAST(loaded_at AS DATE) THEN 'REJECTED_PAST_MATURITY' END AS reason
  FROM ranked
  WHERE rn = 1
), latest AS (
  SELECT * FROM judged WHERE version IS NOT NULL QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY version DESC) = 1
), sound AS (
  SELECT * FROM judged WHERE version IS NOT NULL AND reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY version DESC) = 1
)
SELECT l.trade_id, l.version, l.reason AS rejection_reason, l.source_system, l.source_file_name, l.loaded_at,
       s.version AS last_sound_version, s.currency, s.notional
FROM latest l JOIN sound s USING (trade_id)
WHERE l.reason IS NOT NULL AND l.trade_id NOT IN (SELECT trade_id FROM judged WHERE version IS NULL AND reason IS NULL)
