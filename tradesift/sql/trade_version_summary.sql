SELECT trade_id, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT version) AS BIGINT) AS versions,
       max(version) AS max_version,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       CAST(count(*) FILTER (WHERE disposition = 'VALID_CURRENT') AS BIGINT) AS valid_rows,
       CAST(count(*) FILTER (WHERE disposition LIKE 'REJECTED\_%' ESCAPE '\') AS BIGINT) AS rejected_rows
FROM classified
GROUP BY trade_id
