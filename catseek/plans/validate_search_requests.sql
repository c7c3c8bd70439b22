-- Validation status of every queued search request.
WITH s AS (
  SELECT request_id, count(*) AS n, count(key_word) AS filled, count(DISTINCT lower(key_word)) AS dist
  FROM search_keywords GROUP BY request_id
)
SELECT r.request_id,
  CASE
    WHEN NOT (coalesce(r.report IN ('flat', 'parented'), false)
              AND coalesce(r.key_word_or IN ('0', '1'), false)
              AND coalesce(CASE WHEN r.report = 'parented' THEN r.search_in_names IN ('0', '1', '2') ELSE r.search_in_names IN ('0', '1') END, false)
              AND (r.report <> 'parented' OR r.include_system_tables IS NULL OR r.include_system_tables IN ('0', '1')))
      THEN 'bad_switch'
    WHEN coalesce(s.n, 0) = 0 THEN 'no_keywords'
    WHEN s.filled < s.n THEN 'null_keyword'
    WHEN s.dist < s.filled THEN 'duplicate_keyword'
    ELSE 'ok'
  END AS status,
  CAST(coalesce(s.n, 0) AS INTEGER) AS n_keywords
FROM search_requests r LEFT JOIN s ON s.request_id = r.request_id
