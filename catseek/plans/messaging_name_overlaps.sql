-- Messaging names a database uses in more than one list.
WITH msg AS (
  SELECT db, name, 'SB_MESSAGE_TYPE' AS type_desc FROM cat_message_types
  UNION ALL SELECT db, name, 'SB_CONTRACT' FROM cat_contracts
  UNION ALL SELECT db, name, 'SB_SERVICE' FROM cat_services
)
SELECT db, name, CAST(count(DISTINCT type_desc) AS INTEGER) AS kinds,
       bool_or(type_desc = 'SB_MESSAGE_TYPE') AS in_message_types,
       bool_or(type_desc = 'SB_CONTRACT') AS in_contracts,
       bool_or(type_desc = 'SB_SERVICE') AS in_services
FROM msg GROUP BY db, name HAVING count(DISTINCT type_desc) >= 2
