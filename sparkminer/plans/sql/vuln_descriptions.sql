WITH rows AS (
  SELECT cve.cve_data_meta.id AS id, feed_name, lastmodifieddate, publisheddate, configurations, impact,
         coalesce(array_to_string(list_transform(cve.description.description_data, lambda d: d.value), ' '), '') AS description
  FROM cve_feed WHERE cve.cve_data_meta.id IS NOT NULL),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC, feed_name DESC, description,
                         configurations IS NULL, impact IS NULL, publisheddate) AS rn FROM rows) WHERE rn = 1)
SELECT id, description FROM cur
