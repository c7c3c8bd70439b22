-- Objects whose definition text hits 'dead' or 'lock', one flag per keyword.
WITH rules AS (
  SELECT db, coalesce(contains(upper(collation_name), '_CS') OR contains(upper(collation_name), '_BIN'), false) AS cs
  FROM cat_databases
),
kw(key_word) AS (VALUES ('dead'), ('lock')),
dh AS (
  SELECT DISTINCT d.db, d.object_id, k.key_word
  FROM cat_definitions d LEFT JOIN rules r ON r.db = d.db CROSS JOIN kw k
  WHERE d.text IS NOT NULL AND lower(d.text) LIKE '%' || CASE WHEN coalesce(r.cs, false) THEN k.key_word ELSE lower(k.key_word) END || '%'
)
SELECT db, object_id,
       CAST(max(CASE WHEN key_word = 'dead' THEN 1 END) AS SMALLINT) AS "dead",
       CAST(max(CASE WHEN key_word = 'lock' THEN 1 END) AS SMALLINT) AS "lock"
FROM dh GROUP BY db, object_id
