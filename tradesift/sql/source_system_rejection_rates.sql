SELECT source_system, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE disposition LIKE 'REJECTED\_%' ESCAPE '\') AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE disposition = 'SUPERSEDED_SAME_VERSION') AS BIGINT) AS superseded,
       CAST(count(*) FILTER (WHERE disposition LIKE 'REJECTED\_%' ESCAPE '\') AS DOUBLE) / count(*) AS rejected_share
FROM classified
GROUP BY source_system
