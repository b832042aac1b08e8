WITH v AS (
    SELECT count(*) FILTER (WHERE trade_status = 'ACTIVE') AS a,
           count(*) FILTER (WHERE trade_status = 'EXPIRED') AS e,
           coalesce(sum(notional), 0) AS amount
    FROM current_trades
), r AS (SELECT count(*) AS r FROM rejection_log),
k AS (SELECT a, e, r, a + e + r AS total, amount FROM v, r)
SELECT format('{:,}', a) AS active_label,
       format('{:,}', e) AS expired_label,
       format('{:,}', r) AS rejected_label,
       '$' || format('{:,.0f}', CAST(amount AS DOUBLE)) AS notional_label,
       'Active (' || CAST(round_even(CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * a / total END, 0) AS BIGINT) || '%)' AS active_legend,
       'Expired (' || CAST(round_even(CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * e / total END, 0) AS BIGINT) || '%)' AS expired_legend,
       'Rejected (' || CAST(round_even(CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * r / total END, 0) AS BIGINT) || '%)' AS rejected_legend
FROM k
