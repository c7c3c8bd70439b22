-- Every database with whether each layout searches it by default.
SELECT db,
       db NOT IN ('master', 'tempdb', 'model', 'msdb') AS flat_scope,
       db NOT IN ('master', 'tempdb', 'model', 'msdb', 'SSISDB') AS parented_scope
FROM cat_databases
