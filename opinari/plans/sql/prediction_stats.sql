-- Label distribution and UTC daily trend of all stored predictions, no date bounds.
SELECT 'distribution' AS kind, prediction AS key, count(*) AS count
FROM prediction_docs
GROUP BY prediction
UNION ALL
SELECT 'trend' AS kind, strftime(CAST(ingested_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS key, count(*) AS count
FROM prediction_docs
GROUP BY 2
