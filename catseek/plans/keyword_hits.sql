-- Every document against every requested keyword, case-insensitive LIKE.
WITH kw AS (SELECT DISTINCT key_word FROM search_keywords WHERE key_word IS NOT NULL)
SELECT DISTINCT d.doc_id, k.key_word
FROM documents d CROSS JOIN kw k
WHERE d.text IS NOT NULL AND lower(d.text) LIKE '%' || lower(k.key_word) || '%'
