-- uses: latest_requests
WITH reports AS (
    SELECT * REPLACE (regexp_replace(trim(borough, ' '), '^Staten Is$', 'Staten Island') AS borough)
    FROM latest_requests
    WHERE address IS NOT NULL
),
best AS (
    SELECT
        borough, address, latitude, longitude,
        count(*) AS support,
        count(*) / sum(count(*)) OVER (PARTITION BY borough, address) AS agreement
    FROM reports
    WHERE located
    GROUP BY borough, address, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY borough, address ORDER BY count(*) DESC, latitude, longitude
    ) = 1
)
SELECT row_id, borough, address, best.latitude, best.longitude, support, agreement
FROM reports
LEFT JOIN best USING (borough, address)
WHERE located IS NOT TRUE
