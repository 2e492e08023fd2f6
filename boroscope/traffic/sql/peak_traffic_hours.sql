-- uses: clean_traffic
SELECT hour, sum(volume)::BIGINT AS total_volume
FROM clean_traffic
GROUP BY ALL
ORDER BY total_volume DESC, hour NULLS FIRST
