-- uses: latest_requests
WITH daily AS (
    SELECT borough, complaint_type, created_date::DATE AS day, count(*) AS complaints
    FROM latest_requests
    GROUP BY ALL
),
baselines AS (
    SELECT
        today.*,
        coalesce(sum(past.complaints), 0) AS total,
        coalesce(28 * sum(past.complaints * past.complaints) - sum(past.complaints) ** 2, 0)
            AS spread
    FROM daily AS today
    LEFT JOIN daily AS past
        ON past.borough = today.borough
        AND past.complaint_type IS NOT DISTINCT FROM today.complaint_type
        AND past.day BETWEEN today.day - 28 AND today.day - 1
    GROUP BY ALL
)
SELECT
    borough, complaint_type, day, complaints,
    total / 28 AS baseline_mean,
    sqrt(spread / (28 * 27)) AS baseline_sd,
    (complaints - baseline_mean) / greatest(baseline_sd, 1) AS score
FROM baselines
WHERE day >= (SELECT min(day) FROM daily) + 28 AND score >= 3 - 1e-12
