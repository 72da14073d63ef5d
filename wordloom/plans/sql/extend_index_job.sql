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
split AS (
  SELECT shard_id, line_no, raw, layout,
         length(raw) - length(replace(raw, chr(9), '')) AS tabs,
         split_part(raw, chr(9), 1) AS word,
         CASE WHEN strpos(raw, chr(9)) > 0 THEN substr(raw, strpos(raw, chr(9)) + 1) END AS body
  FROM index_shards
),
shaped AS (
  SELECT *,
         tabs = 1 AND word <> '' AND regexp_matches(body, '(?s)^(.*) ([0-9]+)$') AS shape_ok,
         regexp_extract(body, '(?s)^(.*) ([0-9]+)$', 1) AS rest,
         TRY_CAST(regexp_extract(body, '(?s)^(.*) ([0-9]+)$', 2) AS BIGINT) AS ordinal
  FROM split
),
items AS (
  SELECT *,
         CASE
           WHEN NOT shape_ok THEN NULL
           WHEN layout = 'docs' THEN
             list_transform(list_filter(string_split_regex(rest, ' +'), lambda d: d <> ''),
                            lambda d: struct_pack(doc := d, tf := CAST(NULL AS BIGINT)))
           WHEN layout = 'postings' THEN
             list_transform(
               CASE WHEN regexp_replace(regexp_replace(rest, '^ +| +$', '', 'g'), ',$', '') = '' THEN []
                    ELSE string_split(regexp_replace(regexp_replace(rest, '^ +| +$', '', 'g'), ',$', ''), ', ') END,
               lambda it: struct_pack(
                 doc := CASE WHEN regexp_full_match(it, '(?s)(.+) #([0-9]+)') THEN regexp_extract(it, '(?s)^(.+) #([0-9]+)$', 1) END,
                 tf := CASE WHEN regexp_full_match(it, '(?s)(.+) #([0-9]+)') THEN TRY_CAST(regexp_extract(it, '(?s)^(.+) #([0-9]+)$', 2) AS BIGINT) END))
         END AS entries
  FROM shaped
),
checked AS (
  SELECT *,
         coalesce(entries IS NOT NULL AND len(entries) > 0 AND ordinal IS NOT NULL
                  AND list_bool_and(list_transform(entries, lambda e: e.doc IS NOT NULL AND (layout = 'docs' OR e.tf IS NOT NULL))),
                  false) AS valid
  FROM items
),
postings AS (
  SELECT shard_id, line_no, word, layout, ordinal, unnest(entries) AS e FROM checked WHERE valid
),
entries AS (
  SELECT shard_id, line_no, word, e.doc AS doc, e.tf AS tf, ordinal, layout FROM postings
),
listed AS (SELECT entry FROM word_lists WHERE list_name IN ('stop_default', 'skip_editorial')),
merged AS (
  SELECT word, doc, CAST(sum(tf) AS BIGINT) AS tf
  FROM (
    SELECT word, doc, 1 AS tf FROM pieces WHERE regexp_full_match(word, '[A-z]+')
    UNION ALL SELECT word, doc, tf FROM entries WHERE layout = 'postings'
  )
  WHERE word NOT IN (SELECT entry FROM listed)
  GROUP BY word, doc
)
SELECT row_number() OVER (ORDER BY word) AS term_id, word, list(struct_pack(doc := doc, tf := tf) ORDER BY doc) AS postings
FROM merged GROUP BY word
