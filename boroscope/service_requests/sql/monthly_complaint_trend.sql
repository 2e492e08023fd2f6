-- uses: latest_requests
SELECT year, month, count(*) AS count FROM latest_requests GROUP BY ALL ORDER BY ALL
