SELECT file_name, file_path, size_bytes, modified_at,
       CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS load_order
FROM inbox_files
WHERE suffix(file_name, '.jsonl')
