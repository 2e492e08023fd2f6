-- uses: typed_requests
WITH reports AS (
    SELECT *, created_at > lag(created_at) OVER same + INTERVAL 2 HOURS AS after_pause
    FROM (SELECT DISTINCT unique_key, address, complaint_type, created_at FROM typed_requests)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW same AS (PARTITION BY address, complaint_type ORDER BY created_at)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause)
            OVER (PARTITION BY address, complaint_type ORDER BY created_at)
            AS burst
    FROM reports
)
SELECT
    address, complaint_type,
    min(created_at) AS first_created,
    max(created_at) AS last_created,
    count(*) AS reports
FROM numbered
GROUP BY address, complaint_type, burst
HAVING count(*) >= 2
