SELECT rejection_reason AS reason, CAST(count(*) AS BIGINT) AS count,
       CASE rejection_reason
           WHEN 'REJECTED_LOWER_VERSION' THEN 'Lower version'
           WHEN 'SUPERSEDED_SAME_VERSION' THEN 'Superseded (same version)'
           WHEN 'REJECTED_PAST_MATURITY' THEN 'Past maturity'
           WHEN 'REJECTED_INVALID_NOTIONAL' THEN 'Invalid notional'
           WHEN 'REJECTED_INVALID_CURRENCY' THEN 'Invalid currency'
           WHEN 'REJECTED_INVALID_DATES' THEN 'Invalid dates'
           ELSE rejection_reason
       END AS label
FROM rejection_log
GROUP BY rejection_reason
ORDER BY count, reason
