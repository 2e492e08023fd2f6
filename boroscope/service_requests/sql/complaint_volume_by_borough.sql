-- uses: latest_requests
SELECT borough, count(*) AS total_complaints, rank() OVER (ORDER BY count(*) DESC)::INT AS rank
FROM latest_requests
GROUP BY borough
ORDER BY rank, borough
