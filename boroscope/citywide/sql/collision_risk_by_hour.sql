-- uses: weekly_cells
SELECT
    borough, hour,
    sum(crashes)::BIGINT AS collisions,
    sum(crashes) / nullif(sum(sum(crashes)) OVER (PARTITION BY borough), 0) AS collision_share,
    sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY borough), 0) AS traffic_share,
    collision_share / nullif(traffic_share, 0) AS relative_risk
FROM weekly_cells
GROUP BY borough, hour
