-- Each located y and x of map_points, with the code of every area that contains it.
WITH edges AS (
    SELECT zip_code, a.latitude AS y0, a.longitude AS x0, b.latitude AS y1, b.longitude AS x1
    FROM (
        SELECT zip_code, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
        FROM zip_areas
        WHERE len(boundary) >= 3
            AND list_count([c.latitude + c.longitude FOR c IN boundary]) = len(boundary)
    )
)
SELECT y, x, zip_code
FROM (SELECT DISTINCT y, x FROM map_points WHERE located)
JOIN edges ON y BETWEEN least(y0, y1) AND greatest(y0, y1)
GROUP BY ALL
HAVING count(*) FILTER ((y0 > y) <> (y1 > y) AND x < x0 + (x1 - x0) * (y - y0) / (y1 - y0)) % 2 = 1
    OR bool_or(
        x BETWEEN least(x0, x1) AND greatest(x0, x1) AND (x1 - x0) * (y - y0) = (y1 - y0) * (x - x0)
    )
