WITH versions AS (
  SELECT file_id, path, op, size_bytes,
         timezone('UTC', modified_at) AS modified_at, timezone('UTC', listed_at) AS listed_at,
         regexp_extract(path, '[^/]*$') AS doc,
         row_number() OVER (PARTITION BY path ORDER BY listed_at DESC, file_id DESC) = 1 AS is_latest,
         count(*) OVER (PARTITION BY path) AS n_versions,
         count(*) FILTER (WHERE op = 'write') OVER (PARTITION BY path) AS n_writes
  FROM source_files
),
current_files AS (
  SELECT path, file_id, doc, modified_at, listed_at, n_versions
  FROM versions
  WHERE is_latest AND op = 'write' AND NOT (starts_with(doc, '_') OR starts_with(doc, '.'))
),
status AS (
  SELECT file_id,
         CASE WHEN starts_with(doc, '_') OR starts_with(doc, '.') THEN 'hidden'
              WHEN is_latest AND op = 'write' THEN 'current'
              ELSE 'superseded' END AS status
  FROM versions
),
grouped AS (
  SELECT l.file_id, l.byte_offset, coalesce(s.status, 'unlisted') AS reason, count(*) AS n
  FROM file_lines l LEFT JOIN status s ON l.file_id = s.file_id
  GROUP BY ALL
)
SELECT file_id, byte_offset,
       CASE WHEN reason = 'current' THEN 'duplicate' ELSE reason END AS reason,
       CASE WHEN reason = 'current' THEN n - 1 ELSE n END AS n_rows
FROM grouped
WHERE (CASE WHEN reason = 'current' THEN n - 1 ELSE n END) > 0
