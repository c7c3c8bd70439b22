-- The databases each request searches.
WITH items AS (
  SELECT request_id, report, dbs, trim(translate(item, '''[]', '')) AS item
  FROM (SELECT request_id, report, dbs, unnest(string_split(dbs, ',')) AS item FROM search_requests WHERE dbs IS NOT NULL)
),
sel AS (
  SELECT i.request_id, i.report, d.db FROM items i JOIN cat_databases d ON lower(i.item) = lower(d.db)
  UNION ALL
  SELECT r.request_id, r.report, d.db FROM search_requests r CROSS JOIN cat_databases d WHERE r.dbs IS NULL
)
SELECT DISTINCT request_id, db FROM sel
WHERE db NOT IN ('master', 'tempdb', 'model', 'msdb') AND NOT (report = 'parented' AND db = 'SSISDB')
