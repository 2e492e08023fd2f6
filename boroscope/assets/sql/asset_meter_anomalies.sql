-- uses: typed_assets
WITH versions AS (
    SELECT
        row_id, asset_id,
        try_cast(regexp_extract(reading_date, '(?s)^\s*(\d{4}-\d\d-\d\d)([T ].*)?\s*$', 1) AS DATE)
            AS day,
        CASE WHEN regexp_full_match(usage, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
            THEN try_cast(trunc(try_cast(usage AS DOUBLE)) AS INT)
        END AS used
    FROM asset_readings
),
levelled AS (
    SELECT *, median(nullif(used, 0)::DOUBLE) OVER (PARTITION BY asset_id) AS level
    FROM (
        SELECT DISTINCT ON (asset_id, day) * FROM versions
        WHERE used >= 0 AND day IS NOT NULL ORDER BY row_id DESC
    )
    LEFT JOIN typed_assets USING (asset_id)
),
judged AS (
    SELECT
        asset_id, kind, day, used,
        lag(day) OVER (PARTITION BY asset_id ORDER BY day) AS previous,
        quantile_disc(nullif(used, 0) / level, 0.5) OVER (PARTITION BY kind, day) AS usual_share,
        level * coalesce(usual_share, 1) AS expected,
        CASE
            WHEN used = 0 THEN 'dead'
            WHEN used > 1.5 * expected THEN 'high'
            WHEN 1.5 * used < expected THEN 'low'
        END AS finding
    FROM levelled
)
SELECT
    asset_id, kind, finding, min(day) AS first_day, max(day) AS last_day,
    sum(used)::BIGINT AS usage, sum(expected) AS expected_usage
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY asset_id, finding ORDER BY day)::INT AS run
    FROM judged WHERE finding IS NOT NULL
)
GROUP BY asset_id, kind, finding, run
UNION ALL
SELECT asset_id, kind, 'silent', previous + 1, day - 1, NULL, NULL
FROM judged
WHERE day - previous > 1
