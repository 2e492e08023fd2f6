-- uses: collision_severity_by_borough
SELECT
    borough, total_collisions, population,
    round(total_collisions * 10000000 / nullif(population, 0)) / 100 AS collisions_per_100k
FROM collision_severity_by_borough
JOIN borough_population USING (borough)
ORDER BY collisions_per_100k DESC NULLS LAST, borough
