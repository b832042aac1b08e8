SELECT * FROM rejection_log WHERE rejected_at < TIMESTAMP '2026-10-01 00:00:00'
