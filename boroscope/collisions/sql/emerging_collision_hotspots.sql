-- uses: placed_collisions
WITH crashes AS (
    SELECT
        floor(latitude * 500)::INT AS y,
        floor(longitude * 500)::INT AS x,
        rank() OVER (ORDER BY year, month) + (count(*) OVER (PARTITION BY year, month) - 1) / 2
            AS mid_rank
    FROM placed_collisions
    WHERE located
),
city AS (
    SELECT count(*) AS total, var_pop(mid_rank) AS spread FROM crashes
),
cells AS (
    SELECT y AS cell_y, x AS cell_x, count(*) AS collisions FROM crashes GROUP BY ALL
)
SELECT
    cell_y, cell_x, collisions,
    count(*) AS nearby_collisions,
    sum(mid_rank - (total + 1) / 2)
        / nullif(sqrt(spread * count(*) * (total - count(*)) / (total - 1)), 0) AS trend_score,
    CASE
        WHEN trend_score >= 3 THEN 'rising'
        WHEN trend_score <= -3 THEN 'falling'
        ELSE 'steady'
    END AS trend
FROM cells
JOIN crashes ON y BETWEEN cell_y - 1 AND cell_y + 1 AND x BETWEEN cell_x - 1 AND cell_x + 1
CROSS JOIN city
GROUP BY cell_y, cell_x, collisions, total, spread
HAVING count(*) >= 30
