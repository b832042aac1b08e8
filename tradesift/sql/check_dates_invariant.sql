SELECT trade_id, version, trade_date, maturity_date
FROM current_trades
WHERE maturity_date < trade_date
