-- uses: pulled_lines as landing_lines, landed_requests as service_requests
-- uses: landed_traffic as traffic_counts, landed_collisions as collisions
-- uses: city_report_run, paged_pull_resume
WITH figures (table_name, figure) AS (
    SELECT result, complaints FROM requests_report
    UNION ALL SELECT result, total_volume FROM traffic_report
    UNION ALL SELECT result, collisions FROM collisions_report
),
tables AS (
    FROM city_report_run
    UNION ALL SELECT 'requests', 'cache', count(*) FROM service_requests
    UNION ALL SELECT 'traffic', 'cache', count(*) FROM traffic_counts
    UNION ALL SELECT 'collisions', 'cache', count(*) FROM collisions
)
SELECT
    feed, table_name, row_count,
    if(table_name = 'cache' OR table_name LIKE 'clean%', NULL, coalesce(total, 0))::BIGINT AS total,
    coalesce(failed_pulls, 0) AS failed_pulls
FROM tables
LEFT JOIN (SELECT table_name, sum(figure) AS total FROM figures GROUP BY ALL) USING (table_name)
LEFT JOIN (
    SELECT feed, count(*) AS failed_pulls FROM paged_pull_resume WHERE state = 'failed' GROUP BY ALL
) USING (feed)
