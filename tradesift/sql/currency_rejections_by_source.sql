WITH counted AS (
  SELECT source_system, CAST(rejected_at AS DATE) AS day, currency,
         upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) IN ('USD', 'EUR', 'GBP', 'JPY', 'INR', 'AUD', 'CHF') AS near
  FROM rejection_log
  WHERE rejection_reason = 'REJECTED_INVALID_CURRENCY' AND currency NOT IN ('USD', 'EUR', 'GBP', 'JPY', 'INR', 'AUD', 'CHF')
)
SELECT source_system, day, count(*) FILTER (near) AS near_miss, count(*) FILTER (NOT near) AS unsupported,
       list_sort(list(DISTINCT currency)) AS currencies
FROM counted
GROUP BY source_system, day
