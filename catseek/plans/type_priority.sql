-- Flat and parented sort priorities of every object.
WITH o AS (SELECT DISTINCT db, object_id, parent_object_id, rtrim(type) AS type FROM cat_objects),
par AS (SELECT DISTINCT db, object_id AS pid, rtrim(type) AS ptype FROM cat_objects),
j AS (SELECT o.*, par.ptype, coalesce(par.ptype, o.type) AS sort_type FROM o LEFT JOIN par ON par.db = o.db AND par.pid = o.parent_object_id)
SELECT db, object_id,
       CASE type WHEN 'P' THEN 1 WHEN 'V' THEN 2 WHEN 'IF' THEN 3 WHEN 'FN' THEN 4 ELSE 100 END AS flat_priority,
       CASE sort_type WHEN 'P' THEN 1 WHEN 'V' THEN 2 WHEN 'IF' THEN 3 WHEN 'FN' THEN 4 WHEN 'U' THEN 5 ELSE 100 END AS parented_priority,
       sort_type
FROM j
