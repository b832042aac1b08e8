SELECT trade_id, version, maturity_date, counterparty, currency, notional,
       CAST(maturity_date - DATE '2027-01-01' AS INTEGER) AS days_left
FROM current_trades
WHERE trade_status = 'ACTIVE'
  AND maturity_date >= DATE '2027-01-01'
  AND maturity_date <= DATE '2027-01-01' + INTERVAL 30 DAY
