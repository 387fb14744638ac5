-- Bronze comments whose id equals some raw record position (ids in file, then record order).
WITH bronze AS (
  SELECT row_number() OVER (ORDER BY source_file, record_no) - 1 AS id, texto, etiqueta
  FROM raw_comments
)
SELECT CAST(id AS BIGINT) AS id, texto, etiqueta AS sentimiento,
       strftime(make_timestamp((1770465600 + (('0x' || substr(md5('42:ingested_at:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT
                                % 7776001)) * 1000000), '%Y-%m-%d') AS fecha
FROM bronze
WHERE id IN (SELECT record_no FROM raw_comments)
