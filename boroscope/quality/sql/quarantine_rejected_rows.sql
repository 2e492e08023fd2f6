-- uses: typed_requests, typed_traffic, typed_collisions
WITH failures (feed, record_key, field_name, raw_value, reason) AS (
    SELECT 'requests', unique_key, 'created_date', created_date, 'unreadable'
    FROM typed_requests WHERE created_at IS NULL
    UNION ALL
    SELECT 'requests', unique_key, 'borough', borough, 'missing'
    FROM typed_requests WHERE created_at IS NOT NULL AND borough IS NULL
    UNION ALL
    SELECT 'traffic', id, 'vol', vol, if(volume < 0, 'negative', 'unreadable')
    FROM typed_traffic WHERE volume IS NULL OR volume < 0
    UNION ALL
    SELECT 'traffic', id, 'yr', yr, 'unreadable'
    FROM typed_traffic WHERE volume >= 0 AND year IS NULL
    UNION ALL
    SELECT 'collisions', collision_id, 'crash_date', crash_date, 'unreadable'
    FROM typed_collisions WHERE crash_day IS NULL
    UNION ALL
    SELECT 'collisions', collision_id, 'borough', borough, 'unknown'
    FROM typed_collisions WHERE crash_day IS NOT NULL AND borough_name IS NULL
)
SELECT * REPLACE (if(raw_value IS NULL, 'missing', reason) AS reason) FROM failures
