SELECT trade_id, version, rejection_reason, rejected_at, source_file_name
FROM rejection_log
ORDER BY rejected_at DESC, trade_id ASC NULLS FIRST, version ASC NULLS FIRST,
         rejection_reason ASC NULLS FIRST, source_file_name ASC NULLS FIRST
LIMIT 50
