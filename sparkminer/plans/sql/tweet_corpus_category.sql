WITH docs AS (
  SELECT tweet_id, clean_text, string_split(clean_text, ' ') AS words
  FROM (SELECT tweet_id, lower(regexp_replace(text, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')) AS clean_text
        FROM (SELECT DISTINCT tweet_id, text FROM tweets WHERE text IS NOT NULL))),
lt AS (SELECT corpus, unnest(regexp_split_to_array(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+')) AS raw FROM corpus_lines),
cw AS (SELECT corpus, regexp_replace(lower(raw), '[^\p{L}\p{N}_ \t\n\r\f\v]', '', 'g') AS word FROM lt WHERE raw <> ''),
wc AS (SELECT corpus, word, count(*) AS count FROM cw
       WHERE word NOT IN (SELECT word FROM lexicon WHERE list = 'stop') GROUP BY 1, 2),
pa AS (SELECT DISTINCT word, score FROM lexicon WHERE list = 'afinn' AND score IS NOT NULL),
pol AS (SELECT wc.corpus, wc.word, pa.score, wc.count FROM wc JOIN pa USING (word)),
ptok AS (SELECT tweet_id, unnest(words) AS word FROM docs),
cs0 AS (SELECT ptok.tweet_id, pol.corpus, sum(pol.score) AS s FROM ptok JOIN (SELECT DISTINCT corpus, word, score FROM pol) pol USING (word) GROUP BY 1, 2),
grid AS (SELECT tweet_id, unnest(['amber', 'basalt', 'cobalt', 'dune', 'ember']) AS corpus FROM docs),
cs AS (SELECT g.tweet_id, g.corpus, CAST(coalesce(cs0.s, 0) AS BIGINT) AS sentiment FROM grid g LEFT JOIN cs0 USING (tweet_id, corpus)),
wide AS (SELECT tweet_id, list(abs(sentiment) ORDER BY corpus) AS a FROM cs GROUP BY tweet_id)
SELECT tweet_id, CAST(CASE WHEN len(list_filter(a, lambda x: x = list_max(a))) = 1 THEN list_position(a, list_max(a)) ELSE 0 END AS INTEGER) AS category FROM wide
