WITH l AS (SELECT DISTINCT src, dst FROM web_links),
d AS (SELECT src, count(*) AS deg FROM l GROUP BY src),
w AS (SELECT l.src, l.dst, CAST(1.0 AS DOUBLE) / d.deg AS share FROM l JOIN d USING (src))
SELECT dst AS node, sum(share) AS contribution FROM w GROUP BY dst
