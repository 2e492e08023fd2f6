-- uses: latest_requests
SELECT
    agency, borough,
    len(hours) AS total_cases,
    hours[(50 * len(hours) + 99) // 100] AS p50_hours,
    hours[(90 * len(hours) + 99) // 100] AS p90_hours,
    hours[(99 * len(hours) + 99) // 100] AS p99_hours
FROM (
    SELECT agency, borough, list(resolution_hours ORDER BY resolution_hours) AS hours
    FROM latest_requests
    WHERE resolution_hours BETWEEN 0 AND 720
    GROUP BY ALL
)
