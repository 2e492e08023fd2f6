-- uses: complaint_volume_by_borough, monthly_complaint_trend
-- uses: collision_severity_by_borough, peak_traffic_hours
WITH points (series, sort_key, label, value) AS (
    SELECT 'complaints_by_borough', rank, borough, total_complaints FROM complaint_volume_by_borough
    UNION ALL
    SELECT 'monthly_complaints', year * 12 + month, printf('%d-%02d', year, month), count
    FROM monthly_complaint_trend
    UNION ALL
    SELECT 'collisions_by_borough', -total_collisions, borough, total_collisions
    FROM collision_severity_by_borough
    UNION ALL
    SELECT 'injured_by_borough', -total_collisions, borough, total_injured
    FROM collision_severity_by_borough
    UNION ALL
    SELECT 'traffic_by_hour', hour, printf('%02d:00', hour), total_volume
    FROM peak_traffic_hours
    WHERE hour IS NOT NULL
)
SELECT
    series,
    row_number() OVER (PARTITION BY series ORDER BY sort_key, label)::INT AS position,
    label, value,
    CASE series
        WHEN 'traffic_by_hour' THEN printf('%.1fM', ((value + 50000) // 100000) / 10)
        ELSE format('{:,}', value)
    END AS value_label
FROM points
