-- uses: counter_readings
WITH pairs AS (
    SELECT
        *,
        date_diff('minute', slot, lead(slot) OVER series) // 15 AS distance,
        lead(volume) OVER series::DOUBLE - volume AS rise
    FROM counter_readings
    WINDOW series AS (PARTITION BY id ORDER BY slot)
)
SELECT id, slot, volume::DOUBLE AS volume, false AS filled FROM counter_readings
UNION ALL
SELECT id, slot + to_minutes(15 * step), volume + rise * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM pairs WHERE distance <= 9)
