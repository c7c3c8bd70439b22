-- Objects whose own name holds 'Dead' under each database's case rule.
WITH rules AS (
  SELECT db, coalesce(contains(upper(collation_name), '_CS') OR contains(upper(collation_name), '_BIN'), false) AS cs
  FROM cat_databases
),
kw(key_word) AS (VALUES ('Dead'))
SELECT DISTINCT o.db, o.object_id, o.name
FROM cat_objects o LEFT JOIN rules r ON r.db = o.db CROSS JOIN kw k
WHERE CASE WHEN coalesce(r.cs, false) THEN o.name LIKE '%' || k.key_word || '%' ELSE lower(o.name) LIKE '%' || lower(k.key_word) || '%' END
