-- Prediction documents with missing fields defaulted, values widened and the UTC ingest day.
SELECT doc_id AS id,
       coalesce(comment_id, 0) AS comment_id,
       coalesce(text_original, '') AS text_original,
       coalesce(text_clean, '') AS text_clean,
       coalesce(prediction, '') AS prediction,
       coalesce(CAST(confidence AS DOUBLE), 0.0) AS confidence,
       CASE WHEN probabilities IS NULL THEN MAP(CAST([] AS VARCHAR[]), CAST([] AS DOUBLE[]))
            ELSE CAST(probabilities AS MAP(VARCHAR, DOUBLE)) END AS probabilities,
       ingested_at,
       coalesce(model_version, '') AS model_version,
       CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_date
FROM prediction_docs
