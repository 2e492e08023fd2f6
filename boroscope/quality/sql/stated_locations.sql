-- The coordinates and the stated postal area of every clean request and crash.
-- uses: latest_requests, placed_collisions
SELECT feed, row_id, latitude AS y, longitude AS x, located, left(trim(zip_code, ' '), 5) AS stated
FROM (
    SELECT 'requests' AS feed, row_id, latitude, longitude, located, zip_code FROM latest_requests
    UNION ALL
    SELECT 'collisions', row_id, latitude, longitude, located, zip_code FROM placed_collisions
)
