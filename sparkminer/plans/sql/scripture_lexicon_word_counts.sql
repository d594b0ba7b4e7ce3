WITH lt AS (SELECT corpus, unnest(regexp_split_to_array(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+')) AS raw FROM corpus_lines),
cw AS (SELECT corpus, regexp_replace(lower(raw), '[^\p{L}\p{N}_ \t\n\r\f\v]', '', 'g') AS word FROM lt WHERE raw <> ''),
wc AS (SELECT corpus, word, count(*) AS count FROM cw
       WHERE word NOT IN (SELECT word FROM lexicon WHERE list = 'stop') GROUP BY 1, 2),
lx AS (SELECT DISTINCT list, word FROM lexicon WHERE list IN ('positive', 'negative'))
SELECT cw.corpus, lx.list, cw.word, count(*) AS count FROM cw JOIN lx USING (word) GROUP BY 1, 2, 3
