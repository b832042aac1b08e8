WITH days AS (
    SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2026-07-01', DATE '2027-01-02', INTERVAL 1 DAY) t(d)
), seen AS (
    SELECT d.run_date, m.*
    FROM days d JOIN trade_messages m ON m.loaded_at < CAST(d.run_date AS TIMESTAMP) + INTERVAL 7 HOUR
), ranked AS (
    SELECT *,
        max(version) OVER (PARTITION BY run_date, trade_id) AS max_version_for_trade,
        row_number() OVER (
            PARTITION BY run_date, trade_id, version
            ORDER BY event_timestamp DESC NULLS FIRST, loaded_at DESC NULLS FIRST,
                     source_file_name DESC NULLS FIRST, trade_date DESC NULLS FIRST,
                     maturity_date DESC NULLS FIRST, counterparty DESC NULLS FIRST,
                     instrument_type DESC NULLS FIRST, notional DESC NULLS FIRST,
                     currency DESC NULLS FIRST, price DESC NULLS FIRST, status DESC NULLS FIRST,
                     source_system DESC NULLS FIRST
        ) AS rn
    FROM seen
), classified AS (
    SELECT run_date, maturity_date,
        CASE
            WHEN version < max_version_for_trade THEN 'REJECTED_LOWER_VERSION'
            WHEN rn > 1 THEN 'SUPERSEDED_SAME_VERSION'
            WHEN notional <= 0 THEN 'REJECTED_INVALID_NOTIONAL'
            WHEN currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'INR', 'AUD', 'CHF') THEN 'REJECTED_INVALID_CURRENCY'
            WHEN maturity_date < trade_date THEN 'REJECTED_INVALID_DATES'
            WHEN maturity_date < CAST(loaded_at AS DATE) THEN 'REJECTED_PAST_MATURITY'
            ELSE 'VALID_CURRENT'
        END AS disposition
    FROM ranked
), counts AS (
    SELECT run_date, count(*) AS messages,
        count(*) FILTER (WHERE disposition = 'VALID_CURRENT') AS valid_trades,
        count(*) FILTER (WHERE disposition = 'VALID_CURRENT' AND (maturity_date >= run_date OR maturity_date IS NULL)) AS active_trades,
        count(*) FILTER (WHERE disposition = 'VALID_CURRENT' AND maturity_date < run_date) AS expired_trades,
        count(*) FILTER (WHERE disposition = 'SUPERSEDED_SAME_VERSION') AS superseded_messages,
        count(*) FILTER (WHERE disposition LIKE 'REJECTED\_%' ESCAPE '\') AS rejected_messages
    FROM classified GROUP BY run_date
)
SELECT d.run_date,
       CAST(coalesce(messages, 0) AS BIGINT) AS messages, CAST(coalesce(valid_trades, 0) AS BIGINT) AS valid_trades,
       CAST(coalesce(active_trades, 0) AS BIGINT) AS active_trades, CAST(coalesce(expired_trades, 0) AS BIGINT) AS expired_trades,
       CAST(coalesce(superseded_messages, 0) AS BIGINT) AS superseded_messages,
       CAST(coalesce(rejected_messages, 0) AS BIGINT) AS rejected_messages
FROM days d LEFT JOIN counts c USING (run_date)
