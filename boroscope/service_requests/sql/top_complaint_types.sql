-- uses: latest_requests
SELECT complaint_type, count(*) AS count
FROM latest_requests
GROUP BY ALL
ORDER BY count DESC, complaint_type NULLS FIRST
LIMIT 15
