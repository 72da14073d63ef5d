WITH stop AS (SELECT DISTINCT entry AS word FROM word_lists WHERE list_name = 'stop_default' AND entry <> '')
SELECT word FROM stop
