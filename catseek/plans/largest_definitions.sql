-- Per database, the ten objects with the longest definition text.
WITH f AS (SELECT DISTINCT db, object_id, colid, text FROM cat_definitions WHERE text IS NOT NULL),
l AS (SELECT db, object_id, CAST(sum(length(text)) AS BIGINT) AS chars FROM f GROUP BY db, object_id),
r AS (SELECT *, row_number() OVER (PARTITION BY db ORDER BY chars DESC, object_id) AS rank FROM l)
SELECT db, object_id, chars, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
