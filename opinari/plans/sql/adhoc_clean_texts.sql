-- Submitted texts with everything but ASCII word characters and white space deleted, then lower-cased.
SELECT request_id, lower(regexp_replace(text, '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')) AS text_clean
FROM predict_requests
