-- uses: latest_requests
WITH queues AS (
    SELECT own.row_id, count(*) AS n
    FROM latest_requests AS own
    JOIN latest_requests AS other
        ON other.borough = own.borough AND other.agency IS NOT DISTINCT FROM own.agency
    WHERE other.created_date < own.created_date
        AND coalesce(other.closed_date > own.created_date, true)
    GROUP BY ALL
),
areas AS (
    SELECT own.row_id, count(*) AS n
    FROM latest_requests AS own
    JOIN latest_requests AS other USING (zip_code)
    WHERE other.created_date < own.created_date
        AND other.created_date >= own.created_date - INTERVAL 168 HOURS
    GROUP BY ALL
)
SELECT
    row_id,
    coalesce(queues.n, 0) AS open_ahead,
    CASE WHEN zip_code IS NOT NULL THEN coalesce(areas.n, 0) END AS zip_requests_7d
FROM latest_requests
LEFT JOIN queues USING (row_id)
LEFT JOIN areas USING (row_id)
