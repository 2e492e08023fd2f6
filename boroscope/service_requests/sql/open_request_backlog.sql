-- uses: latest_requests
WITH sound AS (SELECT * FROM latest_requests WHERE coalesce(resolution_hours, 0) >= 0),
events AS (
    SELECT agency, created_date::DATE AS day, 1 AS step FROM sound
    UNION ALL
    SELECT agency, closed_date::DATE, -1 FROM sound WHERE closed_date IS NOT NULL
)
SELECT
    agency, day,
    count(*) FILTER (step = 1) AS opened,
    count(*) FILTER (step = -1) AS closed,
    sum(sum(step)) OVER (PARTITION BY agency ORDER BY day)::BIGINT AS backlog
FROM events
GROUP BY agency, day
