-- Stored predictions per day and label, and how many of them lie in batches that a retry stored again.
WITH batches AS (
    SELECT substr(doc_id, 1, 18) AS batch, substr(doc_id, 9, 10) AS writer,
           CAST('0x' || substr(doc_id, 1, 8) AS BIGINT) AS second, list(text_original ORDER BY doc_id) AS texts
    FROM prediction_docs
    GROUP BY ALL
), copies AS (
    SELECT DISTINCT later.batch
    FROM batches AS later
    JOIN batches AS earlier ON later.writer = earlier.writer AND later.second - earlier.second BETWEEN 1 AND 60
                           AND CAST(later.texts AS VARCHAR) = CAST(earlier.texts AS VARCHAR) AND len(later.texts) = len(earlier.texts)
), marked AS (
    SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, prediction,
           substr(doc_id, 1, 18) IN (SELECT batch FROM copies) AS copied
    FROM prediction_docs
)
SELECT day, prediction, count(*) AS stored, count(*) FILTER (WHERE copied) AS removed, count(*) FILTER (WHERE NOT copied) AS kept
FROM marked
GROUP BY ALL
