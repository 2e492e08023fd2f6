-- uses: exported_requests as service_requests, latest_requests
SELECT
    row_id, unique_key, created_date, closed_date, agency, complaint_type, status,
    borough, latitude, longitude, year, month, day_of_week, hour, resolution_hours
FROM latest_requests
