-- Page (100 per page, newest doc_id first) and page cursor of every stored prediction.
WITH ranked AS (
  SELECT doc_id, (row_number() OVER (ORDER BY doc_id DESC) - 1) // 100 + 1 AS page
  FROM prediction_docs
)
SELECT doc_id, CAST(page AS BIGINT) AS page, min(doc_id) OVER (PARTITION BY page) AS next_cursor
FROM ranked
