-- Objects of user databases whose own name holds 'dead' or 'lock'.
WITH rules AS (
  SELECT db, coalesce(contains(upper(collation_name), '_CS') OR contains(upper(collation_name), '_BIN'), false) AS cs
  FROM cat_databases
  WHERE db NOT IN ('master', 'tempdb', 'model', 'msdb', 'SSISDB')
),
kw(key_word) AS (VALUES ('dead'), ('lock')),
q AS (
  SELECT DISTINCT o.db, o.object_id, o.name, s.name || '.' || o.name AS object_name,
         rtrim(o.type) AS type, o.type_desc, o.parent_object_id
  FROM cat_objects o JOIN cat_schemas s ON s.db = o.db AND s.schema_id = o.schema_id
),
nh AS (
  SELECT DISTINCT o.db, o.object_id, k.key_word
  FROM cat_objects o JOIN rules r ON r.db = o.db CROSS JOIN kw k
  WHERE CASE WHEN r.cs THEN o.name LIKE '%' || k.key_word || '%' ELSE lower(o.name) LIKE '%' || lower(k.key_word) || '%' END
)
SELECT DISTINCT q.db, q.object_id, CASE WHEN q.type IN ('D', 'PK', 'UQ') THEN q.name ELSE q.object_name END AS object_name,
       q.type, nh.key_word
FROM nh JOIN q ON q.db = nh.db AND q.object_id = nh.object_id
WHERE q.type <> 'S'
