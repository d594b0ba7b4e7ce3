WITH docs AS (
  SELECT tweet_id, clean_text, string_split(clean_text, ' ') AS words
  FROM (SELECT tweet_id, lower(regexp_replace(text, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')) AS clean_text
        FROM (SELECT DISTINCT tweet_id, text FROM tweets WHERE text IS NOT NULL)))
SELECT tweet_id, clean_text, words, CAST(len(words) AS INTEGER) AS token_count FROM docs
