-- uses: typed_requests, typed_traffic, typed_collisions
WITH spellings (feed, raw_borough, kept, borough) AS (
    SELECT 'requests', borough, borough IS NOT NULL, borough_name FROM typed_requests
    UNION ALL
    SELECT 'traffic', boro, true, borough FROM typed_traffic
    UNION ALL
    SELECT 'collisions', borough, borough_name IS NOT NULL, borough_name FROM typed_collisions
)
SELECT
    feed, raw_borough, count(*) AS raw_rows, kept, borough, population IS NOT NULL AS has_population
FROM spellings
LEFT JOIN borough_population USING (borough)
GROUP BY ALL
