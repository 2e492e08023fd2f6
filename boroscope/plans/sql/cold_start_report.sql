-- uses: landed_requests as service_requests, landed_traffic as traffic_counts
-- uses: landed_collisions as collisions, latest_requests, clean_traffic, clean_collisions
SELECT
    feed, borough,
    count(*) AS clean_rows,
    min(year) AS first_year,
    max(year) AS last_year,
    sum(amount)::BIGINT AS total
FROM (
    SELECT 'requests' AS feed, borough, year, NULL AS amount FROM latest_requests
    UNION ALL SELECT 'traffic', borough, year, volume FROM clean_traffic
    UNION ALL SELECT 'collisions', borough, year, persons_injured FROM clean_collisions
)
GROUP BY ALL
