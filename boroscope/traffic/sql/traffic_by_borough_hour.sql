-- uses: clean_traffic
SELECT
    borough, hour,
    ((20 * sum(volume) + count(*)) // (2 * count(*))) / 10 AS avg_volume,
    sum(volume)::BIGINT AS total_volume
FROM clean_traffic
GROUP BY ALL
ORDER BY borough NULLS FIRST, hour NULLS FIRST
