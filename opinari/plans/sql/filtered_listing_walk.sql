-- Every request of a listing walk (label positivo, 15 February to 30 April 2026, 100 per page).
WITH ranked AS (
  SELECT doc_id, (row_number() OVER (ORDER BY doc_id DESC) - 1) // 100 + 1 AS page
  FROM prediction_docs
  WHERE prediction = 'positivo'
    AND CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-02-15' AND DATE '2026-04-30'
), pages AS (
  SELECT page, count(*) AS rows, max(doc_id) AS first_id, min(doc_id) AS next_cursor
  FROM ranked GROUP BY page
), sent AS (
  SELECT 1 AS page, NULL AS cursor
  UNION ALL
  SELECT page + 1, next_cursor FROM pages
)
SELECT CAST(sent.page AS BIGINT) AS page, cursor, coalesce(rows, 0) AS rows, first_id, next_cursor
FROM sent LEFT JOIN pages ON sent.page = pages.page
