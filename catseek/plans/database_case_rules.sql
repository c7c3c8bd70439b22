-- Per database: case-sensitive comparisons and system database flag.
SELECT db,
       coalesce(contains(upper(collation_name), '_CS') OR contains(upper(collation_name), '_BIN'), false) AS case_sensitive,
       db IN ('master', 'tempdb', 'model', 'msdb', 'SSISDB') AS is_system
FROM cat_databases
