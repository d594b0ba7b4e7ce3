SELECT 'Orvath' AS keyword, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[^\p{L}\p{N}_]+')) AS t
      FROM corpus_lines WHERE corpus IN ('amber', 'basalt'))
WHERE t = 'Orvath'
HAVING count(*) > 0
