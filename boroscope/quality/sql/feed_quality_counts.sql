-- uses: quarantine_rejected_rows, latest_requests, clean_traffic, clean_collisions
WITH sizes (feed, raw_rows, clean_rows) AS (
    SELECT 'requests', count(*), (SELECT count(*) FROM latest_requests) FROM service_requests
    UNION ALL
    SELECT 'traffic', count(*), (SELECT count(*) FROM clean_traffic) FROM traffic_counts
    UNION ALL
    SELECT 'collisions', count(*), (SELECT count(*) FROM clean_collisions) FROM collisions
)
SELECT
    feed, raw_rows,
    count(reason) AS rejected_rows,
    raw_rows - rejected_rows - clean_rows AS duplicate_rows,
    clean_rows
FROM sizes
LEFT JOIN quarantine_rejected_rows USING (feed)
GROUP BY feed, raw_rows, clean_rows
