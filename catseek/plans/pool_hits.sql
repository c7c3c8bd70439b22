-- Flat definition hits with own flags and flags pooled by object name.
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
  SELECT DISTINCT q.db, q.object_name, dh.key_word FROM dh JOIN q ON q.db = dh.db AND q.object_id = dh.object_id
),
own AS (
  SELECT db, object_name, max(CASE WHEN key_word = 'dead' THEN 1 END) AS own_dead, max(CASE WHEN key_word = 'lock' THEN 1 END) AS own_lock
  FROM hits GROUP BY db, object_name
),
pooled AS (
  SELECT object_name, max(CASE WHEN key_word = 'dead' THEN 1 END) AS dead, max(CASE WHEN key_word = 'lock' THEN 1 END) AS lock
  FROM hits GROUP BY object_name
)
SELECT o.db, o.object_name, CAST(o.own_dead AS SMALLINT) AS own_dead, CAST(o.own_lock AS SMALLINT) AS own_lock,
       CAST(p.dead AS SMALLINT) AS "dead", CAST(p.lock AS SMALLINT) AS "lock"
FROM own o JOIN pooled p ON p.object_name = o.object_name
