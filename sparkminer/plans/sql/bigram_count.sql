WITH toks AS (
  SELECT regexp_split_to_array(regexp_replace(upper(replace(line, 'ß', 'ss')), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+') AS t
  FROM corpus_lines),
b AS (SELECT unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS bigram FROM toks WHERE len(t) >= 2)
SELECT bigram, count(*) AS count FROM b GROUP BY bigram
