-- uses: latest_requests
SELECT
    agency, borough,
    ((sum(resolution_seconds) + 18 * count(*)) // (36 * count(*))) / 100 AS avg_hours,
    count(*) AS total_cases
FROM latest_requests
WHERE resolution_hours BETWEEN 0 AND 720
GROUP BY ALL
ORDER BY total_cases DESC, agency NULLS FIRST, borough
