-- uses: lost_collisions as map_points, containing_areas
SELECT DISTINCT ON (row_id)
    row_id, collision_id,
    CASE
        WHEN zip_code IS NOT NULL THEN 'matched'
        WHEN located THEN 'outside'
        ELSE 'unlocated'
    END AS outcome,
    zip_code, borough
FROM map_points
LEFT JOIN containing_areas USING (y, x)
LEFT JOIN zip_areas USING (zip_code)
ORDER BY zip_code
