-- Every valid version of every request, in its clean form.
-- uses: typed_requests
SELECT
    * REPLACE (
        created_at AS created_date,
        closed_at AS closed_date,
        latitude_value AS latitude,
        longitude_value AS longitude,
        borough_name AS borough
    ),
    year(created_at)::INT AS year,
    month(created_at)::INT AS month,
    (dayofweek(created_at) + 1)::INT AS day_of_week,
    hour(created_at)::INT AS hour,
    (floor(epoch(closed_at)) - floor(epoch(created_at)))::BIGINT AS resolution_seconds,
    resolution_seconds / 3600 AS resolution_hours,
    abs(latitude_value) <= 90 AND abs(longitude_value) <= 180
        AND (latitude_value <> 0 OR longitude_value <> 0) AS located
FROM typed_requests
WHERE created_at IS NOT NULL AND borough IS NOT NULL
