-- Landed lines with accents folded, lower-cased, cleaned and white-space runs collapsed.
SELECT line_id,
       regexp_replace(regexp_replace(lower(strip_accents(value)), '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g'),
                      '[ \t\n\x0B\f\r]+', ' ', 'g') AS text_clean
FROM comment_lines
