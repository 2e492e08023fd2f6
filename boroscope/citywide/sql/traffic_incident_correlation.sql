-- uses: weekly_cells
SELECT
    borough,
    count(*)::INT AS cells,
    CASE
        WHEN count(*) >= 3 AND count(DISTINCT volume) > 1 AND count(DISTINCT crashes) > 1
            THEN corr(volume, crashes)
    END AS collision_correlation,
    CASE
        WHEN count(*) >= 3 AND count(DISTINCT volume) > 1 AND count(DISTINCT requests) > 1
            THEN corr(volume, requests)
    END AS complaint_correlation
FROM weekly_cells
GROUP BY borough
