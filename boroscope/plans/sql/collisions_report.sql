-- uses: census_population as borough_population, borough_safety_index, hotspot_corridors
SELECT
    result, borough, on_street_name,
    coalesce(total_collisions, collisions) AS collisions,
    total_injured, total_killed, avg_injured_per_collision, population, collisions_per_100k
FROM (
    SELECT 'collision_severity_by_borough' AS result, * FROM collision_severity_by_borough
    UNION ALL BY NAME
    SELECT 'borough_safety_index' AS result, * FROM borough_safety_index
    UNION ALL BY NAME
    SELECT 'hotspot_corridors' AS result, * FROM hotspot_corridors
)
