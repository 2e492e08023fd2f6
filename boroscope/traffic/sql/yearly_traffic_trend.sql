-- uses: clean_traffic
SELECT year, borough, sum(volume)::BIGINT AS total_volume
FROM clean_traffic
GROUP BY ALL
ORDER BY year, borough NULLS FIRST
