-- Documents containing 'red' or 'ring', one flag per keyword.
SELECT doc_id,
       CAST(CASE WHEN contains(lower(text), 'red') THEN 1 END AS SMALLINT) AS red,
       CAST(CASE WHEN contains(lower(text), 'ring') THEN 1 END AS SMALLINT) AS ring
FROM documents
WHERE contains(lower(text), 'red') OR contains(lower(text), 'ring')
