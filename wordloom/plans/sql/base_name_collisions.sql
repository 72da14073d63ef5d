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
)
SELECT doc, count(*) AS n_paths, list_sort(list(path)) AS paths FROM current_files GROUP BY doc HAVING count(*) >= 2
