-- Every object with a schema row, with its schema-qualified name.
WITH q AS (
  SELECT DISTINCT o.db, o.object_id, o.name, s.name || '.' || o.name AS object_name,
         rtrim(o.type) AS type, o.type_desc, o.parent_object_id
  FROM cat_objects o JOIN cat_schemas s ON s.db = o.db AND s.schema_id = o.schema_id
)
SELECT DISTINCT db, object_id, object_name AS qualified_name, type, type_desc FROM q
