-- Per UTC day and predicted label: count, share of the day and trailing 7-day share.
WITH daily AS (
  SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, prediction, count(*) AS count
  FROM prediction_docs
  WHERE ingested_at IS NOT NULL
  GROUP BY ALL
), totals AS (
  SELECT day, sum(count) AS day_total,
         sum(sum(count)) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trailing_total
  FROM daily
  GROUP BY day
)
SELECT d.day, d.prediction, d.count, d.count / t.day_total AS share,
       sum(d.count) OVER (PARTITION BY d.prediction ORDER BY d.day
                          RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / t.trailing_total AS share_7d
FROM daily d JOIN totals t USING (day)
