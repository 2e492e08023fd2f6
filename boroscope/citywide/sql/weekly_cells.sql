-- The feeds per borough, weekday and hour, where the borough's traffic was counted.
-- uses: feed_events
SELECT
    borough,
    hour(instant)::INT AS hour,
    avg(volume) AS volume,
    count(*) FILTER (kind = 'crash') AS crashes,
    count(*) FILTER (kind = 'request') AS requests
FROM feed_events
WHERE borough IS NOT NULL AND instant IS NOT NULL
GROUP BY borough, dayofweek(instant), hour(instant)
HAVING count(volume) > 0
