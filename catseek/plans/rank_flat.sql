-- The flat any-keyword report numbered in report order.
WITH rep AS (
WITH rules AS (
  SELECT db, coalesce(contains(upper(collation_name), '_CS') OR contains(upper(collation_name), '_BIN'), false) AS cs
  FROM cat_databases
  WHERE db NOT IN ('master', 'tempdb', 'model', 'msdb')
),
kw(key_word) AS (VALUES ('dead'), ('lock')),
q AS (
  SELECT DISTINCT o.db, o.object_id, o.name, s.name || '.' || o.name AS object_name,
         rtrim(o.type) AS type, o.type_desc, o.parent_object_id
  FROM cat_objects o JOIN cat_schemas s ON s.db = o.db AND s.schema_id = o.schema_id
),
dh AS (
  SELECT DISTINCT d.db, d.object_id, k.key_word
  FROM cat_definitions d JOIN rules r ON r.db = d.db CROSS JOIN kw k
  WHERE d.text IS NOT NULL AND lower(d.text) LIKE '%' || CASE WHEN coalesce(r.cs, false) THEN k.key_word ELSE lower(k.key_word) END || '%'
),
hits AS (
  SELECT DISTINCT * FROM (
  SELECT q.db, q.object_name, q.type, q.type_desc, dh.key_word FROM dh JOIN q ON q.db = dh.db AND q.object_id = dh.object_id
  ) AS t(db, object_name, type, type_desc, key_word)
),
flags AS (SELECT object_name, max(CASE WHEN key_word = 'dead' THEN 1 END) AS "dead", max(CASE WHEN key_word = 'lock' THEN 1 END) AS "lock" FROM hits GROUP BY object_name),
ent AS (SELECT DISTINCT db, object_name, type, type_desc FROM hits)
SELECT e.db, e.object_name, e.type, e.type_desc, CAST(f."dead" AS SMALLINT) AS "dead", CAST(f."lock" AS SMALLINT) AS "lock"
FROM ent e JOIN flags f ON f.object_name = e.object_name
WHERE f."dead" = 1 OR f."lock" = 1

)
SELECT *, CAST(row_number() OVER (ORDER BY
    CASE type WHEN 'P' THEN 1 WHEN 'V' THEN 2 WHEN 'IF' THEN 3 WHEN 'FN' THEN 4 ELSE 100 END,
    type,
    coalesce("dead", 0) + coalesce("lock", 0) DESC,
    "dead" ASC NULLS FIRST, "lock" ASC NULLS FIRST,
    lower(object_name), object_name, db, type_desc) AS INTEGER) AS position
FROM rep
