-- The crashes and the traffic of every street that has either.
-- uses: clean_collisions, typed_traffic
WITH events AS (
    SELECT borough AS name, on_street_name AS written, NULL AS volume FROM clean_collisions
    UNION ALL
    SELECT borough, street, volume
    FROM (
        SELECT DISTINCT * EXCLUDE (segmentid)
        FROM typed_traffic
        WHERE volume >= 0 AND year IS NOT NULL
    )
)
SELECT
    regexp_replace(trim(name, ' '), '^Staten Is$', 'Staten Island') AS borough,
    upper(regexp_replace(trim(written, ' '), ' +', ' ', 'g')) AS street,
    count(*) - count(volume) AS collisions,
    count(volume) AS traffic_rows,
    96 * avg(volume) AS daily_volume
FROM events
WHERE street <> '' AND name IS NOT NULL
GROUP BY borough, street
