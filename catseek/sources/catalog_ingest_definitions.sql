-- Clean definition fragments of known objects.
SELECT DISTINCT d.db, d.object_id, d.colid, d.text
FROM cat_definitions d
WHERE EXISTS (SELECT 1 FROM cat_objects o WHERE o.db = d.db AND o.object_id = d.object_id)
