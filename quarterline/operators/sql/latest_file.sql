-- Per dataset the most recently modified .xlsx file.
SELECT dataset, file_id, path, modification_time FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY modification_time DESC, path DESC, file_id DESC) AS rn
  FROM landed_files WHERE regexp_matches(path, '\.xlsx$', 'i')) t
WHERE rn = 1
