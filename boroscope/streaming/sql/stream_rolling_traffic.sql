-- uses: distinct_counts
SELECT
    borough,
    slot - to_minutes(back) AS window_start,
    count(*) AS readings,
    sum(volume)::BIGINT AS total_volume,
    max(volume) AS max_volume
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM distinct_counts WHERE slot IS NOT NULL)
GROUP BY ALL
