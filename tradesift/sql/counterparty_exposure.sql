WITH s AS (
    SELECT currency, counterparty, CAST(count(*) AS BIGINT) AS trades,
           CAST(coalesce(sum(notional), 0) AS DECIMAL(38,2)) AS notional
    FROM current_trades
    WHERE trade_status = 'ACTIVE' AND currency IS NOT NULL AND counterparty IS NOT NULL
    GROUP BY currency, counterparty
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY currency ORDER BY notional DESC, counterparty ASC) AS INTEGER) AS rank
    FROM s
)
SELECT currency, rank, counterparty, trades, notional FROM r WHERE rank <= 10
