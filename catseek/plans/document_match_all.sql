-- Documents containing both 'red' and 'ring'.
SELECT doc_id, CAST(1 AS SMALLINT) AS red, CAST(1 AS SMALLINT) AS ring
FROM documents
WHERE contains(lower(text), 'red') AND contains(lower(text), 'ring')
