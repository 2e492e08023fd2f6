-- uses: landed_records
SELECT
    row_id,
    unnest(json_transform(record, '{
        "unique_key": "TEXT", "created_date": "TEXT", "closed_date": "TEXT", "agency": "TEXT",
        "complaint_type": "TEXT", "descriptor": "TEXT", "status": "TEXT", "borough": "TEXT",
        "latitude": "TEXT", "longitude": "TEXT", "city": "TEXT", "zip_code": "TEXT"
    }')),
    CASE WHEN record IS NULL THEN raw_line END AS corrupt_record
FROM landed_records
WHERE feed = 'requests' AND NOT is_blank
