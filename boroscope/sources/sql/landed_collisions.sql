-- The landed crash reports that are not corrupt.
-- uses: landed_records
SELECT
    row_id,
    unnest(json_transform(record, '{
        "collision_id": "TEXT", "crash_date": "TEXT", "crash_time": "TEXT", "borough": "TEXT",
        "zip_code": "TEXT", "latitude": "TEXT", "longitude": "TEXT",
        "on_street_name": "TEXT", "cross_street_name": "TEXT",
        "number_of_persons_injured": "TEXT", "number_of_persons_killed": "TEXT",
        "contributing_factor_vehicle_1": "TEXT", "contributing_factor_vehicle_2": "TEXT",
        "vehicle_type_code1": "TEXT", "vehicle_type_code2": "TEXT"
    }'))
FROM landed_records
WHERE feed = 'collisions' AND record IS NOT NULL
