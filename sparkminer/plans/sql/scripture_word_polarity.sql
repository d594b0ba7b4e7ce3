WITH lt AS (SELECT corpus, unnest(regexp_split_to_array(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+')) AS raw FROM corpus_lines),
cw AS (SELECT corpus, regexp_replace(lower(raw), '[^\p{L}\p{N}_ \t\n\r\f\v]', '', 'g') AS word FROM lt WHERE raw <> ''),
wc AS (SELECT corpus, word, count(*) AS count FROM cw
       WHERE word NOT IN (SELECT word FROM lexicon WHERE list = 'stop') GROUP BY 1, 2),
pa AS (SELECT DISTINCT word, score FROM lexicon WHERE list = 'afinn' AND score IS NOT NULL),
pol AS (SELECT wc.corpus, wc.word, pa.score, wc.count FROM wc JOIN pa USING (word))
SELECT corpus, word, score, count,
  CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS type,
  CAST(row_number() OVER (PARTITION BY corpus ORDER BY count DESC, word, score) AS INTEGER) AS rank
FROM pol
