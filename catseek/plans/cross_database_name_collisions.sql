-- Qualified names that exist in two or more databases.
WITH q AS (
  SELECT DISTINCT o.db, o.object_id, o.name, s.name || '.' || o.name AS object_name,
         rtrim(o.type) AS type, o.type_desc, o.parent_object_id
  FROM cat_objects o JOIN cat_schemas s ON s.db = o.db AND s.schema_id = o.schema_id
)
SELECT object_name, count(DISTINCT db) AS n_databases, count(DISTINCT (db, object_id)) AS n_objects
FROM q GROUP BY object_name HAVING count(DISTINCT db) >= 2
