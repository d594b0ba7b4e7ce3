WITH docs AS (
  SELECT tweet_id, clean_text, string_split(clean_text, ' ') AS words
  FROM (SELECT tweet_id, lower(regexp_replace(text, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')) AS clean_text
        FROM (SELECT DISTINCT tweet_id, text FROM tweets WHERE text IS NOT NULL))),
afinn AS (SELECT word, score FROM lexicon WHERE list = 'afinn' AND score IS NOT NULL),
tok AS (SELECT tweet_id, unnest(words) AS word FROM docs),
ss AS (SELECT tok.tweet_id, sum(afinn.score) AS s FROM tok JOIN afinn USING (word) GROUP BY 1),
lab AS (SELECT d.tweet_id, CAST(coalesce(ss.s, 0) AS BIGINT) AS sentiment, CAST(sign(coalesce(ss.s, 0)) AS INTEGER) AS category
        FROM docs d LEFT JOIN ss USING (tweet_id)),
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
pr AS (SELECT l.category AS label, CAST(sign(c.sentiment) AS INTEGER) AS prediction
       FROM lab l JOIN cs c ON c.tweet_id = l.tweet_id AND c.corpus = 'amber'),
vals AS (SELECT label AS v FROM pr UNION SELECT prediction FROM pr),
cnt AS (SELECT vals.v,
          count(*) FILTER (WHERE label = vals.v AND prediction = vals.v) AS tp,
          count(*) FILTER (WHERE label <> vals.v AND prediction = vals.v) AS fp,
          count(*) FILTER (WHERE label = vals.v AND prediction <> vals.v) AS fn,
          count(*) FILTER (WHERE label <> vals.v AND prediction <> vals.v) AS tn,
          count(*) AS total
        FROM vals, pr GROUP BY vals.v),
m AS (SELECT v AS label, tp + fn AS pos, total,
        CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS tpr,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
      FROM cnt),
mf AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT label, fpr, tpr, precision, recall, f1 FROM mf
