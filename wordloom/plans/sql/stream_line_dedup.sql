WITH ranked AS (
  SELECT file_id, byte_offset, line, timezone('UTC', read_at) AS read_at, row_number() OVER (PARTITION BY file_id, byte_offset ORDER BY read_at, line IS NULL, line) AS rn,
         count(*) OVER (PARTITION BY file_id, byte_offset) AS n_deliveries
  FROM file_lines
)
SELECT file_id, byte_offset, line, read_at, n_deliveries FROM ranked WHERE rn = 1
