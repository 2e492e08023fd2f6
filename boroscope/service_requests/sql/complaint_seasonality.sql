-- uses: latest_requests
WITH months AS (
    SELECT DISTINCT make_date(year, month, 1) AS start FROM latest_requests
),
grid AS (
    SELECT kinds.complaint_type, start, count(row_id) AS n, n / day(last_day(start)) AS rate
    FROM (SELECT DISTINCT complaint_type FROM latest_requests) AS kinds
    CROSS JOIN months
    LEFT JOIN latest_requests AS request
        ON request.complaint_type IS NOT DISTINCT FROM kinds.complaint_type
        AND make_date(year, month, 1) = start
    GROUP BY kinds.complaint_type, start
),
averaged AS (
    SELECT
        *,
        (sum(rate) OVER around - (first(rate) OVER around + last(rate) OVER around) / 2) / 12
            AS usual
    FROM grid
    WINDOW around AS (
        PARTITION BY complaint_type ORDER BY start
        RANGE BETWEEN INTERVAL 6 MONTHS PRECEDING AND INTERVAL 6 MONTHS FOLLOWING
    )
    QUALIFY count(*) OVER around = 13
)
SELECT
    complaint_type,
    month(start)::INT AS month,
    sum(n)::BIGINT AS requests,
    sum(rate) / sum(usual) AS seasonal_index
FROM averaged
GROUP BY complaint_type, month(start)
HAVING sum(usual) > 0
