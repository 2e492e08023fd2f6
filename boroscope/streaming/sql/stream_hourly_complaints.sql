-- uses: request_versions
SELECT
    borough, hour_start,
    count(*) AS complaints,
    count(*) FILTER (first_published > hour_start + INTERVAL 168 HOURS) AS late_complaints
FROM (
    SELECT
        borough, unique_key,
        date_trunc('hour', created_date) AS hour_start,
        timezone('UTC', min(published_at)) AS first_published
    FROM request_versions
    GROUP BY ALL
)
GROUP BY ALL
