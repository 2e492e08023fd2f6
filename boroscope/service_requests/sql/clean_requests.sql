-- uses: latest_requests
SELECT
    row_id, unique_key, created_date, closed_date, agency, complaint_type, descriptor, status,
    borough, latitude, longitude, city, zip_code, year, month, day_of_week, hour, resolution_hours
FROM latest_requests
