-- Objects per database whose definitions use each locking table hint.
WITH rules AS (
  SELECT db, coalesce(contains(upper(collation_name), '_CS') OR contains(upper(collation_name), '_BIN'), false) AS cs
  FROM cat_databases
),
kw(key_word) AS (VALUES ('nolock'), ('rowlock'), ('updlock'), ('holdlock'), ('readpast'), ('tablockx')),
dh AS (
  SELECT DISTINCT d.db, d.object_id, k.key_word
  FROM cat_definitions d LEFT JOIN rules r ON r.db = d.db CROSS JOIN kw k
  WHERE d.text IS NOT NULL AND lower(d.text) LIKE '%' || CASE WHEN coalesce(r.cs, false) THEN k.key_word ELSE lower(k.key_word) END || '%'
)
SELECT db, key_word, count(*) AS objects FROM dh GROUP BY db, key_word
