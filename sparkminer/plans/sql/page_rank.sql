WITH l AS (SELECT DISTINCT src, dst FROM web_links),
d AS (SELECT src, count(*) AS deg FROM l GROUP BY src),
w AS (SELECT l.src, l.dst, CAST(1.0 AS DOUBLE) / d.deg AS share FROM l JOIN d USING (src)),
r0 AS (SELECT DISTINCT src AS node, CAST(1.0 AS DOUBLE) AS rank FROM l),
r1 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r0 r ON r.node = w.src GROUP BY w.dst),
r2 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r1 r ON r.node = w.src GROUP BY w.dst),
r3 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r2 r ON r.node = w.src GROUP BY w.dst),
r4 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r3 r ON r.node = w.src GROUP BY w.dst),
r5 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r4 r ON r.node = w.src GROUP BY w.dst),
r6 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r5 r ON r.node = w.src GROUP BY w.dst),
r7 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r6 r ON r.node = w.src GROUP BY w.dst),
r8 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r7 r ON r.node = w.src GROUP BY w.dst),
r9 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r8 r ON r.node = w.src GROUP BY w.dst),
r10 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r9 r ON r.node = w.src GROUP BY w.dst),
r11 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r10 r ON r.node = w.src GROUP BY w.dst),
r12 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r11 r ON r.node = w.src GROUP BY w.dst),
r13 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r12 r ON r.node = w.src GROUP BY w.dst),
r14 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r13 r ON r.node = w.src GROUP BY w.dst),
r15 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r14 r ON r.node = w.src GROUP BY w.dst),
r16 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r15 r ON r.node = w.src GROUP BY w.dst),
r17 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r16 r ON r.node = w.src GROUP BY w.dst),
r18 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r17 r ON r.node = w.src GROUP BY w.dst),
r19 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r18 r ON r.node = w.src GROUP BY w.dst),
r20 AS (SELECT w.dst AS node, 0.15 + 0.85 * sum(r.rank * w.share) AS rank FROM w JOIN r19 r ON r.node = w.src GROUP BY w.dst)
SELECT node, rank FROM r20
