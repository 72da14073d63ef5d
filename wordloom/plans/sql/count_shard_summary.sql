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
ordered AS (
  SELECT shard_id, lag(word) OVER (PARTITION BY shard_id ORDER BY line_no) >= word AS breaks FROM good
)
SELECT r.shard_id, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_malformed,
       CAST(coalesce(sum(TRY_CAST(cnt AS BIGINT)) FILTER (WHERE reason IS NULL), 0) AS BIGINT) AS total_n,
       NOT coalesce((SELECT bool_or(breaks) FROM ordered o WHERE o.shard_id = r.shard_id), false) AS sorted
FROM reasons r GROUP BY r.shard_id
