-- uses: latest_requests
SELECT day_of_week, hour, count(*) AS count FROM latest_requests GROUP BY ALL ORDER BY ALL
