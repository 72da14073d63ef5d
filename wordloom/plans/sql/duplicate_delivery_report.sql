WITH per_line AS (
  SELECT file_id, byte_offset, count(*) AS n_rows, count(DISTINCT (line, read_at)) AS n_distinct
  FROM file_lines GROUP BY file_id, byte_offset
)
SELECT file_id, CAST(sum(n_rows) AS BIGINT) AS n_rows, count(*) AS n_lines,
       CAST(sum(n_rows) - sum(n_distinct) AS BIGINT) AS n_exact_copies,
       CAST(sum(n_distinct) - count(*) AS BIGINT) AS n_rereads
FROM per_line GROUP BY file_id
