-- uses: latest_requests
WITH watched AS (
    SELECT
        agency,
        coalesce(closed_date::DATE <= last_day, false) AS has_closed,
        (if(has_closed, closed_date::DATE, last_day) - created_date::DATE)::INT AS age_days
    FROM (
        SELECT *, max(timezone('UTC', published_at)::DATE) OVER () AS last_day FROM latest_requests
    )
),
ages AS (
    SELECT
        agency, age_days,
        sum(count(*)) OVER (PARTITION BY agency ORDER BY age_days DESC)::BIGINT AS at_risk,
        count(*) FILTER (has_closed) AS closed
    FROM watched
    WHERE age_days >= 0
    GROUP BY agency, age_days
)
SELECT
    *,
    product(1 - closed / at_risk) OVER so_far AS open_share,
    open_share
        * sqrt(sum(if(closed = at_risk, 0, closed / (at_risk * (at_risk - closed)))) OVER so_far)
        AS standard_error
FROM ages
WINDOW so_far AS (PARTITION BY agency ORDER BY age_days)
