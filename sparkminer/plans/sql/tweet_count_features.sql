WITH docs AS (
  SELECT tweet_id, clean_text, string_split(clean_text, ' ') AS words
  FROM (SELECT tweet_id, lower(regexp_replace(text, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')) AS clean_text
        FROM (SELECT DISTINCT tweet_id, text FROM tweets WHERE text IS NOT NULL))),
occ AS (SELECT tweet_id, token, count(*) AS count FROM (SELECT tweet_id, unnest(words) AS token FROM docs) GROUP BY 1, 2),
voc AS (SELECT token FROM occ GROUP BY token HAVING count(*) >= 5 ORDER BY sum(count) DESC, token LIMIT 30000)
SELECT tweet_id, token, count FROM occ WHERE token IN (SELECT token FROM voc)
