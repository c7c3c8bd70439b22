-- Column-name hits in the flat layout, named schema.object.column.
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
ch AS (
  SELECT DISTINCT c.db, c.object_id, c.name AS column_name, k.key_word
  FROM cat_columns c JOIN rules r ON r.db = c.db CROSS JOIN kw k
  WHERE CASE WHEN r.cs THEN c.name LIKE '%' || k.key_word || '%' ELSE lower(c.name) LIKE '%' || lower(k.key_word) || '%' END
)
SELECT DISTINCT ch.db, q.object_name || '.' || ch.column_name AS object_name, q.type, q.type_desc || ' / COLUMN' AS type_desc, ch.key_word
FROM ch JOIN q ON q.db = ch.db AND q.object_id = ch.object_id
