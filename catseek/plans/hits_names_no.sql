-- Definition-text hits of the parented layout for 'dead' and 'lock'.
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
par AS (
  SELECT DISTINCT o.db, o.object_id AS pid, s.name || '.' || o.name AS parent_object_name,
         rtrim(o.type) AS parent_type, o.type_desc AS parent_type_desc
  FROM cat_objects o LEFT JOIN cat_schemas s ON s.db = o.db AND s.schema_id = o.schema_id
),
p AS (
  SELECT q.*, par.parent_object_name, par.parent_type, par.parent_type_desc
  FROM q LEFT JOIN par ON par.db = q.db AND par.pid = q.parent_object_id
),
dh AS (
  SELECT DISTINCT d.db, d.object_id, k.key_word
  FROM cat_definitions d JOIN rules r ON r.db = d.db CROSS JOIN kw k
  WHERE d.text IS NOT NULL AND lower(d.text) LIKE '%' || CASE WHEN coalesce(r.cs, false) THEN k.key_word ELSE lower(k.key_word) END || '%'
),
hits AS (
  SELECT DISTINCT * FROM (
  SELECT p.db, p.object_name, p.type, p.type_desc, p.parent_object_name, p.parent_type, p.parent_type_desc, 1 AS set_no, dh.key_word FROM dh JOIN p ON p.db = dh.db AND p.object_id = dh.object_id WHERE p.type <> 'S'
  ) AS t(db, object_name, type, type_desc, parent_object_name, parent_type, parent_type_desc, set_no, key_word)
)
SELECT db, object_name, type, type_desc, parent_object_name, parent_type, parent_type_desc,
       CAST(set_no AS TINYINT) AS "set", key_word
FROM hits
