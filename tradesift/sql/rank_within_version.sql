SELECT *,
    max(version) OVER (PARTITION BY trade_id) AS max_version_for_trade,
    CAST(row_number() OVER (
        PARTITION BY trade_id, version
        ORDER BY event_timestamp DESC NULLS FIRST, loaded_at DESC NULLS FIRST,
                 source_file_name DESC NULLS FIRST, trade_date DESC NULLS FIRST,
                 maturity_date DESC NULLS FIRST, counterparty DESC NULLS FIRST,
                 instrument_type DESC NULLS FIRST, notional DESC NULLS FIRST,
                 currency DESC NULLS FIRST, price DESC NULLS FIRST, status DESC NULLS FIRST,
                 source_system DESC NULLS FIRST
    ) AS INTEGER) AS rn_within_version
FROM trade_messages
