SELECT trade_id, version, trade_status, maturity_date, counterparty, notional, currency
FROM current_trades
ORDER BY processed_at DESC, trade_id ASC NULLS FIRST, version ASC NULLS FIRST,
         trade_status ASC NULLS FIRST, maturity_date ASC NULLS FIRST, counterparty ASC NULLS FIRST,
         notional ASC NULLS FIRST, currency ASC NULLS FIRST
LIMIT 200
