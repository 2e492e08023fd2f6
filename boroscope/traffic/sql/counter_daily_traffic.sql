-- uses: counter_readings
WITH hours AS (
    SELECT start.*, CASE WHEN count(*) = 4 THEN sum(part.volume) END AS hour_volume
    FROM counter_readings AS start
    JOIN counter_readings AS part ON part.id = start.id AND part.slot::DATE = start.slot::DATE
    WHERE part.slot BETWEEN start.slot AND start.slot + INTERVAL 45 MINUTES
    GROUP BY ALL
)
SELECT
    id,
    slot::DATE AS day,
    count(*)::INT AS readings,
    sum(volume)::BIGINT AS total_volume,
    first(slot ORDER BY hour_volume DESC, slot) FILTER (hour_volume IS NOT NULL) AS peak_hour_start,
    max(hour_volume)::BIGINT AS peak_hour_volume
FROM hours
GROUP BY ALL
