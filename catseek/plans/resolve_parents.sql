-- Every qualified object with its parent's name, type and description.
WITH q AS (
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
)
SELECT DISTINCT db, object_id, parent_object_name, parent_type, parent_type_desc FROM p
