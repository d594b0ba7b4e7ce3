WITH m AS (SELECT "partition", "offset", decode(value) AS raw FROM visit_stream),
j AS (SELECT "partition", "offset", CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS v FROM m),
p AS (
  SELECT "partition", "offset",
    json_extract_string(v, '$.visitDate') AS visit_date_text,
    CASE WHEN regexp_matches(json_extract_string(v, '$.visitDate'), '^[0-9]{1,18}$')
         THEN make_timestamp(CAST(json_extract_string(v, '$.visitDate') AS BIGINT) * 1000) END AS visit_date,
    json_extract_string(v, '$.country') AS country,
    json_extract_string(v, '$.lastAction') AS last_action,
    CASE WHEN json_type(v, '$.duration') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(v, '$.duration') AS INTEGER) END AS duration
  FROM j)
SELECT "partition", "offset",
  coalesce(visit_date_text, 'null') || ',' || coalesce(country, 'null') || ',' || coalesce(last_action, 'null') || ','
  || coalesce(CAST(duration AS VARCHAR), 'null') AS value
FROM p WHERE last_action = 'ShoppingCart'
