WITH docs AS (
  SELECT tweet_id, clean_text, string_split(clean_text, ' ') AS words
  FROM (SELECT tweet_id, lower(regexp_replace(text, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')) AS clean_text
        FROM (SELECT DISTINCT tweet_id, text FROM tweets WHERE text IS NOT NULL))),
afinn AS (SELECT word, score FROM lexicon WHERE list = 'afinn' AND score IS NOT NULL),
tok AS (SELECT tweet_id, unnest(words) AS word FROM docs),
ss AS (SELECT tok.tweet_id, sum(afinn.score) AS s FROM tok JOIN afinn USING (word) GROUP BY 1),
lab AS (SELECT d.tweet_id, CAST(coalesce(ss.s, 0) AS BIGINT) AS sentiment, CAST(sign(coalesce(ss.s, 0)) AS INTEGER) AS category
        FROM docs d LEFT JOIN ss USING (tweet_id))
SELECT category, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(category AS VARCHAR)) - 1 AS DOUBLE) AS label
FROM lab GROUP BY category
