-- Distinct rows per database and catalog table.
SELECT db, 'schemas' AS source, count(*) AS row_count FROM (SELECT DISTINCT * FROM cat_schemas) GROUP BY db
UNION ALL SELECT db, 'objects', count(*) FROM (SELECT DISTINCT * FROM cat_objects) GROUP BY db
UNION ALL SELECT db, 'definitions', count(*) FROM (SELECT DISTINCT * FROM cat_definitions) GROUP BY db
UNION ALL SELECT db, 'columns', count(*) FROM (SELECT DISTINCT * FROM cat_columns) GROUP BY db
UNION ALL SELECT db, 'message_types', count(*) FROM (SELECT DISTINCT * FROM cat_message_types) GROUP BY db
UNION ALL SELECT db, 'contracts', count(*) FROM (SELECT DISTINCT * FROM cat_contracts) GROUP BY db
UNION ALL SELECT db, 'services', count(*) FROM (SELECT DISTINCT * FROM cat_services) GROUP BY db
