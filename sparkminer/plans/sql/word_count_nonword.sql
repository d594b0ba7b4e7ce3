SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[^\p{L}\p{N}_]+')) AS word FROM corpus_lines)
GROUP BY word
