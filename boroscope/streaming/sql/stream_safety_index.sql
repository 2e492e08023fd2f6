-- uses: clean_collisions
SELECT
    borough, year,
    count(*) AS collisions,
    coalesce(sum(persons_injured), 0)::BIGINT AS injured,
    round(count(*) * 10000000 / nullif(population, 0)) / 100 AS collisions_per_100k
FROM clean_collisions
JOIN borough_population USING (borough)
GROUP BY borough, year, population
