-- Distinct objects per database and trimmed type.
SELECT db, rtrim(type) AS type, type_desc, count(DISTINCT object_id) AS n_objects
FROM cat_objects GROUP BY db, rtrim(type), type_desc
