-- Occurrences of every single-space-separated word per predicted label.
SELECT prediction, word, count(*) AS count
FROM (SELECT prediction, unnest(string_split(text_clean, ' ')) AS word
      FROM prediction_docs WHERE text_clean IS NOT NULL)
GROUP BY ALL
