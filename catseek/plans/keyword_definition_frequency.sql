-- Objects and databases whose definition text holds each requested keyword.
WITH rules AS (
  SELECT db, coalesce(contains(upper(collation_name), '_CS') OR contains(upper(collation_name), '_BIN'), false) AS cs
  FROM cat_databases
),
kw AS (SELECT DISTINCT key_word FROM search_keywords WHERE key_word IS NOT NULL),
dh AS (
  SELECT DISTINCT d.db, d.object_id, k.key_word
  FROM cat_definitions d LEFT JOIN rules r ON r.db = d.db CROSS JOIN kw k
  WHERE d.text IS NOT NULL AND lower(d.text) LIKE '%' || CASE WHEN coalesce(r.cs, false) THEN k.key_word ELSE lower(k.key_word) END || '%'
)
SELECT kw.key_word, CAST(count(dh.object_id) AS BIGINT) AS objects, CAST(count(DISTINCT dh.db) AS BIGINT) AS databases
FROM kw LEFT JOIN dh ON dh.key_word = kw.key_word
GROUP BY kw.key_word
