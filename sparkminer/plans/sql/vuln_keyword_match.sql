WITH rows AS (
  SELECT cve.cve_data_meta.id AS id, feed_name, lastmodifieddate, publisheddate, configurations, impact,
         coalesce(array_to_string(list_transform(cve.description.description_data, lambda d: d.value), ' '), '') AS description
  FROM cve_feed WHERE cve.cve_data_meta.id IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC, feed_name DESC, description,
                         configurations IS NULL, impact IS NULL, publisheddate) AS rn FROM rows) WHERE rn = 1),
tb AS (SELECT id, unnest(string_split(lower(regexp_replace(regexp_replace(description, '[.:,]+\s+|\.$|''|\(TM\)|\(R\)|\(|\)|"', ' ', 'g'), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), ' ')) AS token FROM cur),
tokb AS (SELECT id, token FROM tb WHERE lower(token) NOT IN ('i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would')),
n AS (SELECT count(*) AS n FROM cur),
c AS (SELECT id, token, count(*) AS tf FROM tokb GROUP BY 1, 2),
d AS (SELECT token, count(*) AS df FROM c GROUP BY token),
pr AS (SELECT c.token, c.id, c.tf, d.df, ln((n.n + 1.0) / (d.df + 1.0)) AS idf, c.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS tf_idf
       FROM c JOIN d USING (token), n),
qs AS (SELECT * FROM (VALUES (1, 'overflow,heap-based'), (2, 'sql,injection,SQL'), (3, 'traversal, path'),
                             (4, 'use-after-free,memory,leak,overflow'), (5, 'qqqzzz')) t(query_id, text)),
terms AS (SELECT DISTINCT CAST(query_id AS INTEGER) AS query_id, unnest(string_split(text, ',')) AS token FROM qs),
matched AS (SELECT terms.query_id, terms.token, t.df FROM terms JOIN (SELECT DISTINCT token, df FROM pr) t USING (token))
SELECT query_id, token, df FROM matched
