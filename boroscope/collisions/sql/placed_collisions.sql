-- The clean crashes with their instant, and whether they are located.
-- uses: clean_collisions
SELECT
    *,
    abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) AS located
FROM clean_collisions
JOIN (SELECT DISTINCT row_id, crashed_at FROM typed_collisions) USING (row_id)
