-- Broken references in the raw catalog per database and kind.
WITH o AS (SELECT DISTINCT * FROM cat_objects),
ids AS (SELECT DISTINCT db, object_id FROM cat_objects)
SELECT db, 'object_schema' AS kind, count(*) AS orphans FROM (
  SELECT DISTINCT db, object_id FROM o WHERE NOT EXISTS (SELECT 1 FROM cat_schemas s WHERE s.db = o.db AND s.schema_id = o.schema_id)
) GROUP BY db
UNION ALL
SELECT db, 'object_parent', count(*) FROM (
  SELECT DISTINCT db, object_id FROM o WHERE parent_object_id <> 0
    AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.db = o.db AND ids.object_id = o.parent_object_id)
) GROUP BY db
UNION ALL
SELECT db, 'definition_object', count(*) FROM (
  SELECT DISTINCT db, object_id, colid FROM cat_definitions d
  WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.db = d.db AND ids.object_id = d.object_id)
) GROUP BY db
UNION ALL
SELECT db, 'column_object', count(*) FROM (
  SELECT DISTINCT db, object_id, column_id FROM cat_columns c
  WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.db = c.db AND ids.object_id = c.object_id)
) GROUP BY db
