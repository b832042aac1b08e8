SELECT source_file_name, max(loaded_at) AS loaded_at,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE disposition = 'VALID_CURRENT') AS BIGINT) AS valid_current,
       CAST(count(*) FILTER (WHERE disposition = 'SUPERSEDED_SAME_VERSION') AS BIGINT) AS superseded,
       CAST(count(*) FILTER (WHERE disposition LIKE 'REJECTED\_%' ESCAPE '\') AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE disposition = 'REJECTED_LOWER_VERSION') AS BIGINT) AS lower_version,
       CAST(count(*) FILTER (WHERE disposition = 'REJECTED_INVALID_NOTIONAL') AS BIGINT) AS invalid_notional,
       CAST(count(*) FILTER (WHERE disposition = 'REJECTED_INVALID_CURRENCY') AS BIGINT) AS invalid_currency,
       CAST(count(*) FILTER (WHERE disposition = 'REJECTED_INVALID_DATES') AS BIGINT) AS invalid_dates,
       CAST(count(*) FILTER (WHERE disposition = 'REJECTED_PAST_MATURITY') AS BIGINT) AS past_maturity
FROM classified
GROUP BY source_file_name
