-- uses: street_totals
WITH predicted AS (
    SELECT *, daily_volume * sum(collisions) OVER area / sum(daily_volume) OVER area AS mean
    FROM street_totals
    WHERE daily_volume > 0
    WINDOW area AS (PARTITION BY borough)
),
weighed AS (
    SELECT
        *,
        sum((collisions - mean) ** 2 - mean) OVER area / nullif(sum(mean ** 2) OVER area, 0)
            AS dispersion,
        1 / (1 + greatest(dispersion, 0) * mean) AS weight
    FROM predicted
    WINDOW area AS (PARTITION BY borough)
)
SELECT
    borough, street, collisions, daily_volume,
    mean AS predicted_collisions,
    weight * mean + (1 - weight) * collisions - mean AS excess_collisions
FROM weighed
