-- Clean catalog objects of known databases, type codes trimmed.
SELECT DISTINCT o.db, o.object_id, o.schema_id, o.name, rtrim(o.type) AS type, o.type_desc, o.parent_object_id,
       o.create_date, o.modify_date
FROM cat_objects o WHERE o.db IN (SELECT db FROM cat_databases)
