-- uses: latest_requests
WITH spells AS (
    SELECT
        left(trim(zip_code, ' '), 5) AS zip_code,
        nullif(upper(regexp_replace(trim(complaint_type, ' '), ' +', ' ', 'g')), '') AS kind,
        year,
        floor(epoch(created_date)) AS began,
        if(year(closed_date) < 2099, floor(epoch(closed_date)), NULL) AS ended
    FROM latest_requests
),
waits AS (
    SELECT
        zip_areas.zip_code, borough, kind, year,
        coalesce(ended, last_event) - began AS waited,
        ln(1 + greatest(waited, 0) / 3600) AS wait
    FROM (SELECT *, max(greatest(began, ended)) OVER () AS last_event FROM spells)
    LEFT JOIN zip_areas USING (zip_code)
),
cases AS (
    SELECT
        zip_code, borough, wait,
        nullif(count(*) OVER alike - count(*) OVER own, 0) AS elsewhere,
        coalesce((sum(wait) OVER alike - sum(wait) OVER own) / elsewhere, wait) AS others_wait,
        var_pop(wait) OVER alike * count(*) OVER alike / elsewhere AS spread
    FROM waits
    WHERE waited >= 0
    WINDOW alike AS (PARTITION BY year, kind), own AS (PARTITION BY year, kind, zip_code)
)
SELECT
    zip_code, borough,
    count(*) AS total_cases,
    exp(avg(wait)) - 1 AS typical_hours,
    exp(avg(others_wait)) - 1 AS expected_hours,
    if(sum(spread) > 1e-9, sum(wait - others_wait) / sqrt(sum(spread)), NULL) AS score,
    CASE WHEN score >= 3 THEN 'slower' WHEN score <= -3 THEN 'faster' END AS finding
FROM cases
WHERE zip_code IS NOT NULL
GROUP BY zip_code, borough
