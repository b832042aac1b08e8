WITH logged AS (
  SELECT trade_id, version, source_file_name, list_sort(list(DISTINCT rejection_reason)) AS reasons
  FROM rejection_log GROUP BY ALL
), current AS (
  SELECT trade_id, version, source_file_name, list_sort(list(DISTINCT disposition)) AS reasons
  FROM classified WHERE disposition LIKE 'REJECTED%' GROUP BY ALL
), keys AS (
  SELECT trade_id, version, source_file_name FROM logged UNION SELECT trade_id, version, source_file_name FROM current
)
SELECT k.trade_id, k.version, k.source_file_name,
       CASE WHEN l.reasons IS NULL THEN 'NOT_LOGGED' WHEN c.reasons IS NULL THEN 'NO_LONGER_REJECTED' ELSE 'REASON_CHANGED' END AS finding,
       coalesce(l.reasons, []) AS logged_reasons, coalesce(c.reasons, []) AS current_reasons
FROM keys k
LEFT JOIN logged l ON k.trade_id IS NOT DISTINCT FROM l.trade_id AND k.version IS NOT DISTINCT FROM l.version AND k.source_file_name IS NOT DISTINCT FROM l.source_file_name
LEFT JOIN current c ON k.trade_id IS NOT DISTINCT FROM c.trade_id AND k.version IS NOT DISTINCT FROM c.version AND k.source_file_name IS NOT DISTINCT FROM c.source_file_name
WHERE l.reasons IS DISTINCT FROM c.reasons
