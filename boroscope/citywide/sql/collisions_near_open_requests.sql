-- uses: placed_collisions, latest_requests
WITH distances AS (
    SELECT
        crash.row_id,
        2 * 6371000 * asin(sqrt(
            sin(radians(defect.latitude - crash.latitude) / 2) ** 2
            + cos(radians(crash.latitude)) * cos(radians(defect.latitude))
            * sin(radians(defect.longitude - crash.longitude) / 2) ** 2
        )) AS metres
    FROM (FROM placed_collisions WHERE located) AS crash
    JOIN (FROM latest_requests WHERE located AND agency = 'ROADS') AS defect
        ON created_date < crashed_at AND created_date >= crashed_at - INTERVAL 720 HOURS
    WHERE coalesce(closed_date > crashed_at, true)
)
SELECT
    row_id, collision_id, crashed_at,
    count(metres) AS open_requests,
    min(metres) AS nearest_metres
FROM placed_collisions
LEFT JOIN (FROM distances WHERE metres <= 100) USING (row_id)
WHERE located AND crashed_at IS NOT NULL
GROUP BY ALL
