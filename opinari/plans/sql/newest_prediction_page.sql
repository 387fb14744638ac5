-- The first listing page: the 100 highest doc_ids with defaults filled, and the next cursor.
WITH page AS (
  SELECT doc_id,
         coalesce(comment_id, 0) AS comment_id,
         coalesce(text_original, '') AS text_original,
         coalesce(text_clean, '') AS text_clean,
         coalesce(prediction, '') AS prediction,
         coalesce(CAST(confidence AS DOUBLE), 0.0) AS confidence,
         CASE WHEN probabilities IS NULL THEN MAP(CAST([] AS VARCHAR[]), CAST([] AS DOUBLE[]))
              ELSE CAST(probabilities AS MAP(VARCHAR, DOUBLE)) END AS probabilities,
         ingested_at,
         coalesce(model_version, '') AS model_version
  FROM prediction_docs
  ORDER BY doc_id DESC
  LIMIT 100
)
SELECT *, min(doc_id) OVER () AS next_cursor FROM page
