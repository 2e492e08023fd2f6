-- uses: site_readings
WITH medians AS (
    SELECT
        borough, segment, direction,
        isodow(slot) >= 6 AS on_weekend,
        hour(slot) AS hour,
        year(slot)::INT AS year,
        median(volume::DOUBLE) AS volume
    FROM site_readings
    GROUP BY ALL
)
SELECT
    borough, later.year,
    count(DISTINCT (segment, direction)) AS sites,
    count(*) AS matched_hours,
    sum(later.volume) / nullif(sum(earlier.volume), 0) - 1 AS growth
FROM medians AS later
JOIN medians AS earlier USING (borough, segment, direction, on_weekend, hour)
WHERE later.year = earlier.year + 1
GROUP BY borough, later.year
