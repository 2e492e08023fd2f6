-- uses: clean_collisions
SELECT
    year, month,
    count(*) AS collisions,
    sum(persons_injured)::BIGINT AS injured,
    sum(persons_killed)::BIGINT AS killed
FROM clean_collisions
GROUP BY ALL
ORDER BY year, month
