-- uses: stated_locations as map_points, containing_areas
WITH placed AS (
    SELECT DISTINCT ON (feed, row_id)
        feed, zip_code, stated,
        coalesce(stated IN (SELECT zip_code FROM zip_areas), false) AS is_known
    FROM map_points
    LEFT JOIN containing_areas USING (y, x)
    WHERE located
    ORDER BY zip_code IS DISTINCT FROM stated, zip_code
)
SELECT
    feed, zip_code,
    count(*) FILTER (stated = zip_code) AS same_code,
    count(*) FILTER (is_known AND stated IS DISTINCT FROM zip_code) AS other_code,
    count(*) FILTER (NOT is_known) AS no_code
FROM placed
GROUP BY feed, zip_code
