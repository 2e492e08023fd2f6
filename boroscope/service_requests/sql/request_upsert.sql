-- uses: request_deliveries as service_requests, request_versions
SELECT DISTINCT ON (unique_key)
    unique_key, row_id, created_date, closed_date, agency, complaint_type, status, borough,
    year, month, resolution_hours,
    CASE
        WHEN bool_and(is_update) OVER (PARTITION BY unique_key) THEN 'inserted'
        WHEN is_update THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM request_versions
ORDER BY row_id DESC, is_update
