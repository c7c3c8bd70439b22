-- Messaging names of user databases holding 'dead' or 'lock'.
WITH rules AS (
  SELECT db, coalesce(contains(upper(collation_name), '_CS') OR contains(upper(collation_name), '_BIN'), false) AS cs
  FROM cat_databases
  WHERE db NOT IN ('master', 'tempdb', 'model', 'msdb', 'SSISDB')
),
kw(key_word) AS (VALUES ('dead'), ('lock')),
msg AS (
  SELECT db, name, 'SB_MESSAGE_TYPE' AS type_desc FROM cat_message_types
  UNION ALL SELECT db, name, 'SB_CONTRACT' FROM cat_contracts
  UNION ALL SELECT db, name, 'SB_SERVICE' FROM cat_services
),
mh AS (
  SELECT DISTINCT m.db, m.name, m.type_desc, k.key_word
  FROM msg m JOIN rules r ON r.db = m.db CROSS JOIN kw k
  WHERE CASE WHEN r.cs THEN m.name LIKE '%' || k.key_word || '%' ELSE lower(m.name) LIKE '%' || lower(k.key_word) || '%' END
)
SELECT DISTINCT db, name AS object_name, type_desc, key_word FROM mh
