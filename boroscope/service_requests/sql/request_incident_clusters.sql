-- uses: latest_requests
WITH RECURSIVE links AS (
    SELECT a.row_id AS a, b.row_id AS b
    FROM latest_requests AS a
    JOIN latest_requests AS b USING (complaint_type)
    WHERE a.located AND b.located
        AND b.created_date BETWEEN a.created_date - INTERVAL 6 HOURS
            AND a.created_date + INTERVAL 6 HOURS
        AND sin(radians(b.latitude - a.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * sin(radians(b.longitude - a.longitude) / 2) ** 2 <= sin(100 / 6371000 / 2) ** 2
),
reachable AS (
    SELECT row_id, row_id AS member FROM latest_requests
    UNION
    SELECT row_id, b FROM reachable JOIN links ON a = member
)
SELECT row_id, min(member) AS incident_id, count(*) AS incident_size FROM reachable GROUP BY row_id
