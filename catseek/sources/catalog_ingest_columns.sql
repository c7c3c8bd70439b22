-- Clean columns of known objects.
SELECT DISTINCT c.db, c.object_id, c.column_id, c.name
FROM cat_columns c
WHERE EXISTS (SELECT 1 FROM cat_objects o WHERE o.db = c.db AND o.object_id = c.object_id)
