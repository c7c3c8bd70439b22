-- Documents scored by how many of five keywords they contain.
WITH s AS (
  SELECT doc_id,
         CAST(contains(lower(text), 'red') AS INTEGER) + CAST(contains(lower(text), 'ring') AS INTEGER)
         + CAST(contains(lower(text), 'gold') AS INTEGER) + CAST(contains(lower(text), 'river') AS INTEGER)
         + CAST(contains(lower(text), 'stone') AS INTEGER) AS score
  FROM documents WHERE text IS NOT NULL
)
SELECT doc_id, score FROM s WHERE score > 0
