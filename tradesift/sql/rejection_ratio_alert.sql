WITH builds AS (
    SELECT rejected_at AS b, count(*) AS appended FROM rejection_log GROUP BY rejected_at
), seen AS (
    SELECT bl.b, m.*
    FROM builds bl JOIN trade_messages m ON m.loaded_at < bl.b
), ranked AS (
    SELECT *,
        max(version) OVER (PARTITION BY b, trade_id) AS max_version_for_trade,
        row_number() OVER (
            PARTITION BY b, trade_id, version
            ORDER BY event_timestamp DESC NULLS FIRST, loaded_at DESC NULLS FIRST,
                     source_file_name DESC NULLS FIRST, trade_date DESC NULLS FIRST,
                     maturity_date DESC NULLS FIRST, counterparty DESC NULLS FIRST,
                     instrument_type DESC NULLS FIRST, notional DESC NULLS FIRST,
                     currency DESC NULLS FIRST, price DESC NULLS FIRST, status DESC NULLS FIRST,
                     source_system DESC NULLS FIRST
        ) AS rn
    FROM seen
), valid AS (
    SELECT b, count(*) FILTER (WHERE NOT (version < max_version_for_trade) IS TRUE AND rn = 1
                               AND NOT coalesce(notional <= 0, FALSE)
                               AND NOT coalesce(currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'INR', 'AUD', 'CHF'), FALSE)
                               AND NOT coalesce(maturity_date < trade_date, FALSE)
                               AND NOT coalesce(maturity_date < CAST(loaded_at AS DATE), FALSE)) AS valid_trades
    FROM ranked GROUP BY b
)
SELECT bl.b AS rejected_at, CAST(bl.appended AS BIGINT) AS appended, CAST(coalesce(v.valid_trades, 0) AS BIGINT) AS valid_trades,
       CASE WHEN coalesce(v.valid_trades, 0) = 0 THEN NULL ELSE bl.appended / v.valid_trades END AS ratio
FROM builds bl LEFT JOIN valid v USING (b)
WHERE CASE WHEN coalesce(v.valid_trades, 0) = 0 THEN NULL ELSE bl.appended / v.valid_trades END > 0.05
