-- uses: clean_collisions
WITH crashes AS (
    SELECT
        persons_injured,
        list_sort([
            upper(regexp_replace(trim(kind, ' '), ' +', ' ', 'g'))
            FOR kind IN [vehicle_type_code1, vehicle_type_code2] IF trim(kind, ' ') <> ''
        ]) AS vehicles
    FROM clean_collisions
    WHERE persons_injured IS NOT NULL
),
pairs AS (
    SELECT
        vehicles[1] AS vehicle_a, vehicles[2] AS vehicle_b,
        count(*) AS n,
        count(*) FILTER (persons_injured > 0) AS with_injuries,
        with_injuries / n AS p,
        1.96::DOUBLE AS z,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM crashes
    WHERE len(vehicles) > 0
    GROUP BY vehicles
)
SELECT
    vehicle_a, vehicle_b, n AS collisions, with_injuries, p AS injury_share,
    (p + z * z / (2 * n) - margin) / (1 + z * z / n) AS share_low,
    (p + z * z / (2 * n) + margin) / (1 + z * z / n) AS share_high
FROM pairs
