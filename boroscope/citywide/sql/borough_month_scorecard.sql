-- uses: feed_events
SELECT
    borough, year, month,
    count(*) FILTER (kind = 'request') AS complaints,
    count(*) FILTER (kind = 'crash') AS collisions,
    coalesce(sum(persons_injured), 0)::BIGINT AS injured,
    avg(volume) AS avg_volume,
    CASE WHEN population > 0 THEN complaints / population * 100000 END AS complaints_per_100k,
    CASE WHEN population > 0 THEN collisions / population * 100000 END AS collisions_per_100k
FROM feed_events
JOIN borough_population USING (borough)
WHERE month BETWEEN 1 AND 12
GROUP BY borough, year, month, population
