-- uses: placed_collisions, typed_assets
WITH crashes AS (FROM placed_collisions WHERE located),
pairs AS (
    SELECT
        asset_id, installed_date,
        crash_date - installed_date BETWEEN -365 AND -1 AS is_before,
        crash_date - installed_date BETWEEN 1 AND 365 AS is_after,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(asset.latitude - crash.latitude) / 2) ** 2
            + cos(radians(crash.latitude)) * cos(radians(asset.latitude))
            * sin(radians(asset.longitude - crash.longitude) / 2) ** 2
        ))) <= 50 AS is_near
    FROM (FROM typed_assets WHERE located AND kind = 'SIGNAL') AS asset, crashes AS crash
    WHERE installed_date - 365 >= (SELECT min(crash_date) FROM crashes)
        AND installed_date + 365 <= (SELECT max(crash_date) FROM crashes)
        AND (retired_date <= installed_date + 365) IS NOT TRUE
)
SELECT
    asset_id, installed_date,
    count(*) FILTER (is_before AND is_near) AS crashes_before,
    count(*) FILTER (is_after AND is_near) AS crashes_after,
    crashes_before * count(*) FILTER (is_after AND NOT is_near)
        / nullif(count(*) FILTER (is_before AND NOT is_near), 0) AS expected_after,
    crashes_after / nullif(expected_after, 0) AS crash_ratio
FROM pairs
GROUP BY asset_id, installed_date
