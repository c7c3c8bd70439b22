-- Clean keyword list of every request whose keyword set is clean, with flag positions.
WITH s AS (
  SELECT request_id, count(*) AS n, count(key_word) AS filled, count(DISTINCT lower(key_word)) AS dist
  FROM search_keywords GROUP BY request_id
),
valid AS (
  SELECT r.request_id FROM search_requests r JOIN s ON s.request_id = r.request_id
  WHERE s.n > 0 AND s.filled = s.n AND s.dist = s.filled
)
SELECT k.request_id, k.key_word,
       CAST(row_number() OVER (PARTITION BY k.request_id ORDER BY lower(k.key_word), k.key_word) AS INTEGER) AS position
FROM search_keywords k JOIN valid v ON v.request_id = k.request_id
