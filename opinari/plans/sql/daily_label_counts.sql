-- Stored predictions per UTC day and predicted label, no date bounds.
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, prediction, count(*) AS count
FROM prediction_docs
GROUP BY ALL
