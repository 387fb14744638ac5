-- The 50 most frequent words of documents predicted positivo, ties by word.
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text_clean, ' ')) AS word
      FROM prediction_docs WHERE prediction = 'positivo' AND text_clean IS NOT NULL)
GROUP BY word
ORDER BY count DESC, word ASC
LIMIT 50
