WITH e AS (SELECT file, line_no, line FROM access_log WHERE contains(line, 'error'))
SELECT 'Mozilla' AS marker, file, line_no, line FROM e WHERE contains(line, 'Mozilla')
UNION ALL SELECT 'compatible', file, line_no, line FROM e WHERE contains(line, 'compatible')
UNION ALL SELECT 'iPhone', file, line_no, line FROM e WHERE contains(line, 'iPhone')
