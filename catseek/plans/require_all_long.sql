-- Objects whose definition text hits every one of the ten most requested keywords.
WITH rules AS (
  SELECT db, coalesce(contains(upper(collation_name), '_CS') OR contains(upper(collation_name), '_BIN'), false) AS cs
  FROM cat_databases
),
kw AS (
  SELECT key_word FROM search_keywords WHERE key_word IS NOT NULL
  GROUP BY key_word ORDER BY count(*) DESC, key_word LIMIT 10
),
dh AS (
  SELECT DISTINCT d.db, d.object_id, k.key_word
  FROM cat_definitions d LEFT JOIN rules r ON r.db = d.db CROSS JOIN kw k
  WHERE d.text IS NOT NULL AND lower(d.text) LIKE '%' || CASE WHEN coalesce(r.cs, false) THEN k.key_word ELSE lower(k.key_word) END || '%'
)
SELECT db, object_id, CAST(count(*) AS INTEGER) AS n_keywords
FROM dh GROUP BY db, object_id
HAVING count(*) = (SELECT count(*) FROM kw)
