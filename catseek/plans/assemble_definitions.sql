-- Each object's full definition text from its fragments in order.
WITH f AS (SELECT DISTINCT db, object_id, colid, text FROM cat_definitions)
SELECT db, object_id,
       CASE WHEN count(*) FILTER (WHERE text IS NULL) > 0 THEN NULL ELSE string_agg(text, '' ORDER BY colid) END AS text,
       CAST(count(DISTINCT colid) AS INTEGER) AS fragments,
       CASE WHEN count(*) FILTER (WHERE text IS NULL) > 0 THEN NULL ELSE CAST(sum(length(text)) AS BIGINT) END AS chars
FROM f GROUP BY db, object_id
