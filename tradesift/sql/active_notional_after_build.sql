WITH fresh AS (
    SELECT currency, notional,
           CASE WHEN maturity_date < DATE '2027-01-01' THEN 'EXPIRED' ELSE 'ACTIVE' END AS trade_status
    FROM classified WHERE disposition = 'VALID_CURRENT'
), s AS (
    SELECT currency, CAST(coalesce(sum(notional), 0) AS DECIMAL(38,2)) AS notional
    FROM fresh
    WHERE trade_status = 'ACTIVE' AND currency IS NOT NULL
    GROUP BY currency
)
SELECT currency, notional,
       CASE
           WHEN abs(CAST(notional AS DOUBLE)) >= 1e9 THEN '$' || format('{:,.1f}', CAST(notional AS DOUBLE) / 1e9) || 'B'
           WHEN abs(CAST(notional AS DOUBLE)) >= 1e6 THEN '$' || format('{:,.1f}', CAST(notional AS DOUBLE) / 1e6) || 'M'
           WHEN abs(CAST(notional AS DOUBLE)) >= 1e3 THEN '$' || format('{:,.1f}', CAST(notional AS DOUBLE) / 1e3) || 'K'
           ELSE '$' || format('{:,.0f}', CAST(notional AS DOUBLE))
       END AS label
FROM s
ORDER BY notional DESC, currency
