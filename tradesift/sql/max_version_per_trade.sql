SELECT trade_id,
       max(version) AS max_version,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE version IS NULL) AS BIGINT) AS null_versions
FROM trade_messages
GROUP BY trade_id
