-- Total rows and exactly repeated rows of every raw table.
SELECT 'cat_databases' AS table_name, (SELECT count(*) FROM cat_databases) AS total_rows, (SELECT count(*) FROM cat_databases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cat_databases)) AS repeated_rows
UNION ALL SELECT 'cat_schemas' AS table_name, (SELECT count(*) FROM cat_schemas) AS total_rows, (SELECT count(*) FROM cat_schemas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cat_schemas)) AS repeated_rows
UNION ALL SELECT 'cat_objects' AS table_name, (SELECT count(*) FROM cat_objects) AS total_rows, (SELECT count(*) FROM cat_objects) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cat_objects)) AS repeated_rows
UNION ALL SELECT 'cat_definitions' AS table_name, (SELECT count(*) FROM cat_definitions) AS total_rows, (SELECT count(*) FROM cat_definitions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cat_definitions)) AS repeated_rows
UNION ALL SELECT 'cat_columns' AS table_name, (SELECT count(*) FROM cat_columns) AS total_rows, (SELECT count(*) FROM cat_columns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cat_columns)) AS repeated_rows
UNION ALL SELECT 'cat_message_types' AS table_name, (SELECT count(*) FROM cat_message_types) AS total_rows, (SELECT count(*) FROM cat_message_types) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cat_message_types)) AS repeated_rows
UNION ALL SELECT 'cat_contracts' AS table_name, (SELECT count(*) FROM cat_contracts) AS total_rows, (SELECT count(*) FROM cat_contracts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cat_contracts)) AS repeated_rows
UNION ALL SELECT 'cat_services' AS table_name, (SELECT count(*) FROM cat_services) AS total_rows, (SELECT count(*) FROM cat_services) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cat_services)) AS repeated_rows
UNION ALL SELECT 'search_requests' AS table_name, (SELECT count(*) FROM search_requests) AS total_rows, (SELECT count(*) FROM search_requests) - (SELECT count(*) FROM (SELECT DISTINCT * FROM search_requests)) AS repeated_rows
UNION ALL SELECT 'search_keywords' AS table_name, (SELECT count(*) FROM search_keywords) AS total_rows, (SELECT count(*) FROM search_keywords) - (SELECT count(*) FROM (SELECT DISTINCT * FROM search_keywords)) AS repeated_rows
