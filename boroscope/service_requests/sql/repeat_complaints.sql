-- uses: latest_requests
SELECT
    row_id, address, complaint_type,
    lag(row_id) OVER same AS previous_row_id,
    CASE
        WHEN previous_row_id IS NULL THEN 'first'
        WHEN coalesce(lag(closed_date) OVER same > created_date, true) THEN 'duplicate'
        WHEN created_date <= lag(closed_date) OVER same + INTERVAL 720 HOURS THEN 'recurrence'
        ELSE 'new'
    END AS kind
FROM latest_requests
WHERE address IS NOT NULL AND complaint_type IS NOT NULL
WINDOW same AS (PARTITION BY address, complaint_type ORDER BY created_date, row_id)
