-- uses: request_upsert
SELECT agency, borough, count(*) AS open_requests, min(created_date) AS oldest_created
FROM request_upsert
WHERE closed_date IS NULL
GROUP BY ALL
