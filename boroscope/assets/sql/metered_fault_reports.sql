-- uses: asset_meter_anomalies, request_asset_matching
WITH spells AS (
    SELECT asset_id, kind, first_day, last_day
    FROM asset_meter_anomalies
    WHERE kind IN ('LAMP', 'SIGNAL') AND finding = 'dead' OR kind = 'MAIN' AND finding = 'high'
),
attributed AS (
    SELECT asset_id, day, max(first_day) AS first_day
    FROM (SELECT row_id, asset_id FROM request_asset_matching)
    JOIN (SELECT row_id, day FROM fault_reports) USING (row_id)
    JOIN spells USING (asset_id)
    WHERE day BETWEEN first_day AND last_day + 7
    GROUP BY row_id, asset_id, day
)
SELECT
    asset_id, kind, first_day, last_day,
    count(day) AS reports,
    min(day - first_day)::INT AS days_to_report
FROM spells LEFT JOIN attributed USING (asset_id, first_day)
GROUP BY asset_id, kind, first_day, last_day
