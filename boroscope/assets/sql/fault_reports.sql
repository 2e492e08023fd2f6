-- The clean requests that report a faulty asset, with its kind and their day.
-- uses: latest_requests
SELECT
    row_id, latitude, longitude, located, created_date::DATE AS day,
    CASE upper(regexp_replace(trim(complaint_type, ' '), ' +', ' ', 'g'))
        WHEN 'LAMP OUT' THEN 'LAMP' WHEN 'SIGNAL FAULT' THEN 'SIGNAL' WHEN 'BURST PIPE' THEN 'MAIN'
    END AS kind
FROM latest_requests
WHERE kind IS NOT NULL
