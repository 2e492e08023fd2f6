-- uses: fault_reports, typed_assets
WITH distances AS (
    SELECT
        row_id, asset_id,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(asset.latitude - report.latitude) / 2) ** 2
            + cos(radians(report.latitude)) * cos(radians(asset.latitude))
            * sin(radians(asset.longitude - report.longitude) / 2) ** 2
        ))) AS metres
    FROM (FROM fault_reports WHERE located) AS report
    JOIN (FROM typed_assets WHERE located) AS asset USING (kind)
    WHERE (day < installed_date OR day >= retired_date) IS NOT TRUE
),
nearest AS (
    FROM distances WHERE metres <= 100
    QUALIFY metres <= min(metres) OVER (PARTITION BY row_id) + 0.001
)
SELECT
    row_id, kind,
    CASE WHEN asset_id IS NOT NULL THEN 'matched' WHEN located THEN 'no_asset' ELSE 'unlocated' END
        AS outcome,
    asset_id, metres
FROM fault_reports
LEFT JOIN (SELECT DISTINCT ON (row_id) * FROM nearest ORDER BY asset_id) USING (row_id)
