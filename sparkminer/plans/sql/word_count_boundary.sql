WITH runs AS (SELECT unnest(regexp_extract_all(line, '[\p{L}\p{N}_]+|[^\p{L}\p{N}_]+')) AS r FROM corpus_lines),
tok AS (SELECT regexp_replace(r, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS word FROM runs)
SELECT word, count(*) AS count FROM tok WHERE word <> '' GROUP BY word
