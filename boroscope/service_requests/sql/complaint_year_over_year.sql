-- uses: latest_requests
WITH counts AS (
    SELECT borough, complaint_type, year, month, count(*) AS complaints
    FROM latest_requests
    GROUP BY ALL
)
SELECT
    now.*,
    coalesce(past.complaints, 0) AS previous_year,
    now.complaints / past.complaints - 1 AS growth,
    now.complaints / sum(now.complaints) OVER (PARTITION BY now.borough, now.year, now.month)
        AS borough_share
FROM counts AS now
LEFT JOIN counts AS past
    ON past.borough = now.borough
    AND past.complaint_type IS NOT DISTINCT FROM now.complaint_type
    AND past.year = now.year - 1
    AND past.month = now.month
