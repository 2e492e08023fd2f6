-- uses: latest_requests
SELECT
    grouping(borough, agency, complaint_type, year)::INT AS rolled_up,
    borough, agency, complaint_type, year,
    count(*) AS requests,
    count(*) - count(closed_date) AS open_requests,
    count(DISTINCT zip_code) AS zip_codes,
    avg(resolution_hours) FILTER (resolution_hours BETWEEN 0 AND 720) AS avg_hours
FROM latest_requests
GROUP BY CUBE (borough, agency, complaint_type, year)
HAVING count(*) > 0
