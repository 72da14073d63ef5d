WITH classified AS (
  SELECT shard_id, line_no, raw,
         length(raw) - length(replace(raw, chr(9), '')) AS tabs,
         split_part(raw, chr(9), 1) AS word,
         CASE WHEN strpos(raw, chr(9)) > 0 THEN substr(raw, strpos(raw, chr(9)) + 1) END AS cnt
  FROM count_files
),
reasons AS (
  SELECT *,
         CASE
           WHEN raw = '' THEN 'empty'
           WHEN tabs = 0 THEN 'no_tab'
           WHEN tabs >= 2 THEN 'extra_field'
           WHEN word = '' THEN 'empty_word'
           WHEN NOT regexp_full_match(cnt, '[0-9]+') THEN 'bad_count'
           WHEN length(cnt) > 10 OR TRY_CAST(cnt AS DECIMAL(11,0)) > 2147483647 THEN 'overflow'
         END AS reason
  FROM classified
),
good AS (
  SELECT shard_id, line_no, word, CAST(cnt AS BIGINT) AS n FROM reasons WHERE reason IS NULL
),
merged AS (SELECT word, CAST(sum(n) AS BIGINT) AS n FROM good GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n FROM merged WHERE n > 4000
