SELECT currency, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS normalized, CAST(count(*) AS BIGINT) AS messages
FROM trade_messages
WHERE currency IS NOT NULL
  AND currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'INR', 'AUD', 'CHF')
  AND upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) IN ('USD', 'EUR', 'GBP', 'JPY', 'INR', 'AUD', 'CHF')
GROUP BY currency
