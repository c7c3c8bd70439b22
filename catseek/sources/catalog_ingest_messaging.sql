-- The three messaging lists as one table tagged by kind.
WITH msg AS (
  SELECT db, name, 'SB_MESSAGE_TYPE' AS type_desc FROM cat_message_types
  UNION ALL SELECT db, name, 'SB_CONTRACT' FROM cat_contracts
  UNION ALL SELECT db, name, 'SB_SERVICE' FROM cat_services
)
SELECT DISTINCT db, name, type_desc FROM msg
