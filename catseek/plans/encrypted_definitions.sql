-- Objects with a NULL definition fragment, named when possible.
WITH h AS (SELECT DISTINCT db, object_id FROM cat_definitions WHERE text IS NULL),
o AS (SELECT DISTINCT db, object_id, schema_id, name, rtrim(type) AS type FROM cat_objects)
SELECT h.db, h.object_id, s.name || '.' || o.name AS object_name, o.type
FROM h LEFT JOIN o ON o.db = h.db AND o.object_id = h.object_id
LEFT JOIN cat_schemas s ON s.db = o.db AND s.schema_id = o.schema_id
