WITH p AS (SELECT vertex AS v, trim(unnest(string_split(neighbors, ','))) AS part FROM friend_lists),
q AS (SELECT v, CAST(part AS BIGINT) AS n FROM p WHERE regexp_matches(part, '^[+-]?[0-9]+$')),
e AS (SELECT DISTINCT least(v, n) AS u, greatest(v, n) AS w FROM q WHERE v <> n)
SELECT e1.u AS a, e1.w AS b, e2.w AS c
FROM e e1 JOIN e e2 ON e1.u = e2.u AND e1.w < e2.w
JOIN e e3 ON e3.u = e1.w AND e3.w = e2.w
