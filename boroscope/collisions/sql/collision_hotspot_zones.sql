-- uses: placed_collisions
WITH RECURSIVE dense AS (
    SELECT
        floor(latitude * 500)::INT AS cell_y,
        floor(longitude * 500)::INT AS cell_x,
        count(*) AS crashes
    FROM placed_collisions
    WHERE located
    GROUP BY cell_y, cell_x
    QUALIFY count(*) >= 2 * avg(count(*)) OVER ()
),
reachable AS (
    SELECT *, cell_y AS to_y, cell_x AS to_x, crashes AS to_crashes FROM dense
    UNION
    SELECT own.cell_y, own.cell_x, own.crashes, next.*
    FROM reachable AS own
    JOIN dense AS next
        ON next.cell_y BETWEEN to_y - 1 AND to_y + 1 AND next.cell_x BETWEEN to_x - 1 AND to_x + 1
)
SELECT
    cell_y, cell_x,
    crashes AS collisions,
    min([to_y, to_x])[1] AS zone_y,
    min([to_y, to_x])[2] AS zone_x,
    count(*) AS zone_cells,
    sum(to_crashes)::BIGINT AS zone_collisions
FROM reachable
GROUP BY ALL
