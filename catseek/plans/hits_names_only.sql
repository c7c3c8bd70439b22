-- Object, column and messaging name hits of the parented layout.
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
nh AS (
  SELECT DISTINCT o.db, o.object_id, k.key_word
  FROM cat_objects o JOIN rules r ON r.db = o.db CROSS JOIN kw k
  WHERE CASE WHEN r.cs THEN o.name LIKE '%' || k.key_word || '%' ELSE lower(o.name) LIKE '%' || lower(k.key_word) || '%' END
),
ch AS (
  SELECT DISTINCT c.db, c.object_id, c.name AS column_name, k.key_word
  FROM cat_columns c JOIN rules r ON r.db = c.db CROSS JOIN kw k
  WHERE CASE WHEN r.cs THEN c.name LIKE '%' || k.key_word || '%' ELSE lower(c.name) LIKE '%' || lower(k.key_word) || '%' END
),
msg AS (
  SELECT db, name, 'SB_MESSAGE_TYPE' AS type_desc FROM cat_message_types
  UNION ALL SELECT db, name, 'SB_CONTRACT' FROM cat_contracts
  UNION ALL SELECT db, name, 'SB_SERVICE' FROM cat_services
),
mh AS (
  SELECT DISTINCT m.db, m.name, m.type_desc, k.key_word
  FROM msg m JOIN rules r ON r.db = m.db CROSS JOIN kw k
  WHERE CASE WHEN r.cs THEN m.name LIKE '%' || k.key_word || '%' ELSE lower(m.name) LIKE '%' || lower(k.key_word) || '%' END
),
hits AS (
  SELECT DISTINCT * FROM (
  SELECT p.db, CASE WHEN p.type IN ('D', 'PK', 'UQ') THEN p.name ELSE p.object_name END, p.type, p.type_desc, p.parent_object_name, p.parent_type, p.parent_type_desc, 2, nh.key_word FROM nh JOIN p ON p.db = nh.db AND p.object_id = nh.object_id WHERE p.type <> 'S'
  UNION ALL SELECT ch.db, ch.column_name, 'C', 'COLUMN', q.object_name, q.type, q.type_desc, 3, ch.key_word FROM ch JOIN q ON q.db = ch.db AND q.object_id = ch.object_id WHERE q.type <> 'S'
  UNION ALL SELECT mh.db, mh.name, 'SB', mh.type_desc, NULL, NULL, NULL, 4, mh.key_word FROM mh
  ) AS t(db, object_name, type, type_desc, parent_object_name, parent_type, parent_type_desc, set_no, key_word)
)
SELECT db, object_name, type, type_desc, parent_object_name, parent_type, parent_type_desc,
       CAST(set_no AS TINYINT) AS "set", key_word
FROM hits
