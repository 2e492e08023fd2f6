-- uses: traffic_by_borough_hour, peak_traffic_hours
SELECT 'traffic_by_borough_hour' AS result, borough, hour, total_volume, avg_volume
FROM traffic_by_borough_hour
UNION ALL
SELECT 'peak_traffic_hours', NULL, hour, total_volume, NULL FROM peak_traffic_hours
