SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), ' ')) AS word FROM corpus_lines)
GROUP BY word
