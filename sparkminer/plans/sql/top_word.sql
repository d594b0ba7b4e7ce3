WITH t AS (SELECT unnest(string_split(upper(replace(line, 'ß', 'ss')), ' ')) AS raw FROM corpus_lines),
w AS (SELECT regexp_replace(raw, '[-+.^:,]', '', 'g') AS word FROM t)
SELECT word, count(*) AS count FROM w
WHERE regexp_replace(word, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') <> ''
GROUP BY word ORDER BY count DESC, word LIMIT 1
