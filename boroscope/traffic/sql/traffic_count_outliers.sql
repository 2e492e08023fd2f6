-- uses: counter_readings
WITH centred AS (
    SELECT *, median(volume::DOUBLE) OVER peers AS median_volume
    FROM counter_readings
    WINDOW peers AS (PARTITION BY id, hour(slot))
    QUALIFY count(*) OVER peers >= 8
)
SELECT *, median(abs(volume - median_volume)) OVER (PARTITION BY id, hour(slot)) AS median_deviation
FROM centred
QUALIFY abs(volume - median_volume) > 6 * greatest(median_deviation, 1)
