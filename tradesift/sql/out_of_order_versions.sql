WITH keyed AS (
    SELECT * FROM trade_messages
    WHERE trade_id IS NOT NULL AND version IS NOT NULL AND loaded_at IS NOT NULL
)
SELECT m.trade_id, m.version, m.source_file_name, m.loaded_at, e.earlier_max_version
FROM keyed m
JOIN LATERAL (
    SELECT max(p.version) AS earlier_max_version
    FROM keyed p
    WHERE p.trade_id = m.trade_id AND p.loaded_at < m.loaded_at
) e ON TRUE
WHERE m.version < e.earlier_max_version
