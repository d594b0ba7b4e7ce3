WITH b AS (
  SELECT basket_id,
         list_transform(list_filter(regexp_split_to_array(regexp_replace(line, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '[ \t\n\r\f\v]+'),
                                    lambda x: regexp_matches(x, '^[+-]?[0-9]+$')), lambda x: TRY_CAST(x AS BIGINT)) AS items
  FROM market_baskets),
occ AS (SELECT DISTINCT basket_id, item FROM (SELECT basket_id, unnest(items) AS item FROM b) WHERE item IS NOT NULL),
n AS (SELECT CAST(greatest(12, ceil(0.01 * count(*))) AS BIGINT) AS s FROM market_baskets),
fp AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS support
       FROM occ a JOIN occ b ON a.basket_id = b.basket_id AND a.item < b.item
       GROUP BY 1, 2 HAVING count(*) >= (SELECT s FROM n)),
pc AS (SELECT ((a.basket_id % 2) + 2) % 2 AS chunk, a.item AS item_a, b.item AS item_b, count(*) AS c
       FROM occ a JOIN occ b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY 1, 2, 3),
cand AS (SELECT DISTINCT [p.item_a, p.item_b, q.item_b] AS items
         FROM fp p JOIN fp q ON p.item_a = q.item_a AND p.item_b < q.item_b)
SELECT items FROM cand
