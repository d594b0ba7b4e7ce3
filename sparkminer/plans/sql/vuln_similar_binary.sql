WITH rows AS (
  SELECT cve.cve_data_meta.id AS id, feed_name, lastmodifieddate, publisheddate, configurations, impact,
         coalesce(array_to_string(list_transform(cve.description.description_data, lambda d: d.value), ' '), '') AS description
  FROM cve_feed WHERE cve.cve_data_meta.id IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC, feed_name DESC, description,
                         configurations IS NULL, impact IS NULL, publisheddate) AS rn FROM rows) WHERE rn = 1),
ta AS (SELECT id, unnest(string_split(regexp_replace(lower(regexp_replace(regexp_replace(regexp_replace(description, '[.:,]+\s+', ' ', 'g'), '\.$', ''), '''|\(TM\)|\(R\)|\(|\)|"|\n+', '', 'g')), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ' ')) AS token FROM cur),
toka AS (SELECT id, token FROM ta WHERE lower(token) NOT IN ('i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would') AND length(token) >= 3),
vdf AS (SELECT token, count(DISTINCT id) AS df FROM toka WHERE token NOT IN ('attack', 'attacks', 'attacker', 'attackers', 'vulnerability', 'due', 'may', '1', 'exploit', 'affects', 'affected', 'exists', 'version', 'versions', 'id') GROUP BY token HAVING count(DISTINCT id) >= 2),
vocab AS (SELECT token, df, row_number() OVER (ORDER BY token) - 1 AS token_index FROM vdf),
n AS (SELECT count(*) AS n FROM cur),
c AS (SELECT id, token, count(*) AS k FROM toka JOIN vocab USING (token) GROUP BY 1, 2),
tot AS (SELECT id, sum(k) AS total FROM c GROUP BY id),
post AS (SELECT c.id, c.token, CAST(c.k AS DOUBLE) / tot.total AS tf, vocab.df, ln((n.n + 1.0) / (vocab.df + 1.0)) AS idf
         FROM c JOIN tot USING (id) JOIN vocab USING (token), n),
p AS (SELECT id, token, tf, df, idf, tf * idf AS tf_idf FROM post),
nr AS (SELECT id, sqrt(sum(tf_idf * tf_idf)) AS norm FROM p GROUP BY id),
vec AS (SELECT p.id, p.token, p.tf_idf / nr.norm AS w FROM p JOIN nr USING (id) WHERE nr.norm > 0),
ids AS (SELECT DISTINCT id FROM vec),
qd AS (SELECT cur.id, substr(cur.publisheddate, 1, 10) AS day FROM cur JOIN ids USING (id)),
q AS (SELECT id AS query_id FROM qd WHERE day = (SELECT max(day) FROM qd)),
sets AS (SELECT DISTINCT id, token FROM p),
sz AS (SELECT id, count(*) AS size FROM sets GROUP BY id),
sh AS (SELECT q.query_id, b.id, count(*) AS shared
       FROM q JOIN sets a ON a.id = q.query_id JOIN sets b ON b.token = a.token GROUP BY 1, 2),
cs AS (SELECT sh.query_id, sh.id, sh.shared / sqrt(CAST(qs.size AS DOUBLE) * ds.size) AS cosine
       FROM sh JOIN sz qs ON qs.id = sh.query_id JOIN sz ds ON ds.id = sh.id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(cosine, 12) DESC, id) AS rank FROM cs)
SELECT query_id, id, cosine, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
