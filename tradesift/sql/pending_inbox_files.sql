SELECT file_name, size_bytes, modified_at,
       EXISTS (SELECT 1 FROM load_manifest m WHERE m.file_name = f.file_name AND m.status = 'FAILED') AS retry
FROM inbox_files f
WHERE suffix(file_name, '.jsonl')
  AND NOT EXISTS (SELECT 1 FROM load_manifest m WHERE m.file_name = f.file_name AND m.status IN ('LOADED', 'QUARANTINED'))
