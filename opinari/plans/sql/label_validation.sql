-- Every raw record with its lower-cased valid label or the reason it is rejected.
SELECT source_file, record_no,
       CASE WHEN lower(etiqueta) IN ('positivo', 'negativo', 'neutral') THEN lower(etiqueta) END AS label,
       CASE WHEN etiqueta IS NULL THEN 'null_label'
            WHEN lower(etiqueta) IN ('positivo', 'negativo', 'neutral') THEN 'valid'
            ELSE 'unknown_label' END AS status
FROM raw_comments
