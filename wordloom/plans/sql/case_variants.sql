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
ranked_lines AS (
  SELECT file_id, byte_offset, line, timezone('UTC', read_at) AS read_at,
         row_number() OVER (PARTITION BY file_id, byte_offset ORDER BY read_at, line IS NULL, line) AS rn
  FROM file_lines
  WHERE file_id IN (SELECT file_id FROM current_files)
),
corpus AS (
  SELECT l.file_id, l.byte_offset, c.path, c.doc, l.line, l.read_at
  FROM ranked_lines l JOIN current_files c ON l.file_id = c.file_id
  WHERE l.rn = 1
),
pieces AS (
  SELECT file_id, byte_offset, path, doc, read_at,
         unnest(string_split_regex(
           regexp_replace(line, '[ \t\x0B\f]*([\p{L}\p{Nd}\p{Mn}_]+)[ \t\x0B\f]*', chr(10) || '\1' || chr(10), 'g'),
           '[\r\n]')) AS word
  FROM corpus
),
tokens AS (
  SELECT * FROM pieces WHERE regexp_full_match(word, '[A-z]+')
),
counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT lower(word) AS word, count(*) AS n_variants, list_sort(list(word)) AS variants, CAST(sum(n) AS BIGINT) AS n
FROM counts GROUP BY lower(word) HAVING count(*) >= 2
