-- uses: latest_requests
SELECT
    area.zip_code, area.borough, area.population,
    count(request.row_id) AS complaints,
    CASE WHEN area.population > 0 THEN complaints / area.population * 100000 END
        AS complaints_per_100k
FROM latest_requests AS request
FULL JOIN zip_areas AS area ON area.zip_code = left(trim(request.zip_code, ' '), 5)
GROUP BY area.zip_code, area.borough, area.population
