-- Per UTC arrival day: lines, lines with an ISO-8601 event time, lines more than 10 minutes
-- late, lines stamped after arrival, and the largest delay in whole seconds.
WITH timed AS (
  SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day,
         epoch_us(arrived_at) - epoch_us(
           CASE WHEN regexp_full_match(ingested_at,
                      '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?')
                THEN TRY_CAST(CASE WHEN regexp_matches(ingested_at, '(Z|[+-]\d{2}(:?\d{2})?)$') THEN ingested_at
                                   ELSE ingested_at || 'Z' END AS TIMESTAMPTZ) END) AS lag_us
  FROM comment_lines
)
SELECT day, count(*) AS lines, count(lag_us) AS timed,
       count(*) FILTER (WHERE lag_us > 600000000) AS late,
       count(*) FILTER (WHERE lag_us < 0) AS early,
       CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM timed
GROUP BY day
