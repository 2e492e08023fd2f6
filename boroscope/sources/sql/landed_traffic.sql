-- The landed traffic counts that are not corrupt.
-- uses: landed_records
SELECT
    unnest(json_transform(record, '{
        "id": "TEXT", "yr": "TEXT", "m": "TEXT", "d": "TEXT", "hh": "TEXT", "mm": "TEXT",
        "vol": "TEXT", "boro": "TEXT", "direction": "TEXT", "fromst": "TEXT", "tost": "TEXT",
        "street": "TEXT", "segmentid": "TEXT"
    }'))
FROM landed_records
WHERE feed = 'traffic' AND record IS NOT NULL
