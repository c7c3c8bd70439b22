-- Catalog objects that are not system tables.
SELECT DISTINCT db, object_id, name, rtrim(type) AS type, type_desc
FROM cat_objects WHERE rtrim(type) <> 'S'
