WITH e AS (SELECT line FROM access_log WHERE contains(line, 'error'))
SELECT 'total' AS marker, count(*) AS count FROM e
UNION ALL SELECT 'Mozilla', count(*) FILTER (WHERE contains(line, 'Mozilla')) FROM e
UNION ALL SELECT 'compatible', count(*) FILTER (WHERE contains(line, 'compatible')) FROM e
UNION ALL SELECT 'iPhone', count(*) FILTER (WHERE contains(line, 'iPhone')) FROM e
