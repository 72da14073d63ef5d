WITH split AS (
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
)
SELECT shard_id, line_no, raw, layout FROM checked WHERE NOT valid
