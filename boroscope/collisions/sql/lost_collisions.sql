-- The latest dated version of each crash that cleaning drops.
-- uses: clean_collisions
SELECT DISTINCT ON (collision_id)
    row_id, collision_id,
    latitude_value AS y,
    longitude_value AS x,
    abs(y) <= 90 AND abs(x) <= 180 AND (y <> 0 OR x <> 0) AS located
FROM typed_collisions AS crash
ANTI JOIN clean_collisions AS kept ON kept.collision_id IS NOT DISTINCT FROM crash.collision_id
WHERE crash_day IS NOT NULL
ORDER BY row_id DESC
