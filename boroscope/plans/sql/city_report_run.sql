-- uses: requests_report, traffic_report, collisions_report
WITH stored (table_name) AS (
    SELECT result FROM requests_report
    UNION ALL SELECT result FROM traffic_report
    UNION ALL SELECT result FROM collisions_report
    UNION ALL SELECT 'clean_requests' FROM latest_requests
    UNION ALL SELECT 'clean_traffic' FROM clean_traffic
    UNION ALL SELECT 'clean_collisions' FROM clean_collisions
)
SELECT feed, table_name, count(stored.table_name) AS row_count
FROM (
    VALUES
        ('requests', 'clean_requests'),
        ('requests', 'complaint_volume_by_borough'),
        ('requests', 'monthly_complaint_trend'),
        ('requests', 'hourly_complaint_heatmap'),
        ('requests', 'top_complaint_types'),
        ('traffic', 'clean_traffic'),
        ('traffic', 'peak_traffic_hours'),
        ('traffic', 'traffic_by_borough_hour'),
        ('collisions', 'clean_collisions'),
        ('collisions', 'collision_severity_by_borough'),
        ('collisions', 'borough_safety_index'),
        ('collisions', 'hotspot_corridors')
) AS expected (feed, table_name)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
