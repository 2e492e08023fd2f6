-- uses: clean_collisions
SELECT
    borough,
    count(*) AS total_collisions,
    sum(persons_injured)::BIGINT AS total_injured,
    sum(persons_killed)::BIGINT AS total_killed,
    round(1000 * sum(persons_injured) / count(persons_injured)) / 1000 AS avg_injured_per_collision
FROM clean_collisions
GROUP BY borough
ORDER BY total_collisions DESC, borough
