-- Objects whose full text holds 'dead' or 'lock' only across a fragment boundary.
WITH rules AS (
  SELECT db, coalesce(contains(upper(collation_name), '_CS') OR contains(upper(collation_name), '_BIN'), false) AS cs
  FROM cat_databases
),
kw(key_word) AS (VALUES ('dead'), ('lock')),
dh AS (
  SELECT DISTINCT d.db, d.object_id, k.key_word
  FROM cat_definitions d LEFT JOIN rules r ON r.db = d.db CROSS JOIN kw k
  WHERE d.text IS NOT NULL AND lower(d.text) LIKE '%' || CASE WHEN coalesce(r.cs, false) THEN k.key_word ELSE lower(k.key_word) END || '%'
),
f AS (SELECT DISTINCT db, object_id, colid, text FROM cat_definitions WHERE text IS NOT NULL),
full_text AS (SELECT db, object_id, string_agg(text, '' ORDER BY colid) AS text FROM f GROUP BY db, object_id)
SELECT DISTINCT t.db, t.object_id, k.key_word
FROM full_text t LEFT JOIN rules r ON r.db = t.db CROSS JOIN kw k
WHERE lower(t.text) LIKE '%' || CASE WHEN coalesce(r.cs, false) THEN k.key_word ELSE lower(k.key_word) END || '%'
  AND NOT EXISTS (SELECT 1 FROM dh WHERE dh.db = t.db AND dh.object_id = t.object_id AND dh.key_word = k.key_word)
