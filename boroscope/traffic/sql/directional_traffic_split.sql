-- uses: site_readings
WITH means AS (
    SELECT borough, segment, direction, hour(slot) AS hour, avg(volume) AS volume
    FROM site_readings
    WHERE isodow(slot) <= 5 AND hour(slot) IN (6, 7, 8, 9, 16, 17, 18, 19)
    GROUP BY ALL
)
SELECT
    borough, segment, along.direction,
    sum(along.volume) FILTER (hour < 12)
        / nullif(sum(along.volume + against.volume) FILTER (hour < 12), 0) AS morning_share,
    sum(along.volume) FILTER (hour > 12)
        / nullif(sum(along.volume + against.volume) FILTER (hour > 12), 0) AS evening_share,
    coalesce(
        (morning_share >= 0.55 AND 1 - evening_share >= 0.55)
            OR (evening_share >= 0.55 AND 1 - morning_share >= 0.55),
        false
    ) AS is_tidal
FROM means AS along
JOIN means AS against USING (borough, segment, hour)
WHERE along.direction || against.direction IN ('NBSB', 'EBWB')
GROUP BY borough, segment, along.direction
