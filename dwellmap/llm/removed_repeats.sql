WITH texts AS (
  SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), windows AS (
  SELECT doc_id, start, md5(substr(digits, 2 * start + 1, 800)) AS content
  FROM (SELECT doc_id, digits, unnest(range(n_bytes - 399)) AS start FROM texts)
), repeated AS (
  SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), gaps AS (
  SELECT doc_id, start, is_window, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS reached
  FROM (SELECT *, true AS is_window FROM repeated UNION ALL SELECT doc_id, n_bytes, false FROM texts)
  QUALIFY reached IS NULL OR start > reached
), kept AS (
  SELECT doc_id, n_bytes, count(*) FILTER (is_window) AS n_spans,
    string_agg(digits[2 * coalesce(reached, 0) + 1 : 2 * start], '' ORDER BY start) AS digits
  FROM gaps JOIN texts USING (doc_id) GROUP BY ALL
)
SELECT doc_id, n_bytes, n_bytes - strlen(digits) // 2 AS n_removed, n_spans, sha256(unhex(digits)) AS kept_sha256
FROM kept
