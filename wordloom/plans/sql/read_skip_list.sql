WITH skip AS (SELECT DISTINCT entry AS word FROM word_lists WHERE list_name = 'skip_editorial' AND entry <> '')
SELECT word FROM skip
