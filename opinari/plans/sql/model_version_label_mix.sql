-- Per model version and predicted label: count, share of the version's rows, mean confidence.
WITH counts AS (
  SELECT model_version, prediction, count(*) AS count, avg(CAST(confidence AS DOUBLE)) AS mean_confidence
  FROM prediction_docs
  GROUP BY ALL
)
SELECT model_version, prediction, count, count / sum(count) OVER (PARTITION BY model_version) AS share,
       mean_confidence
FROM counts
