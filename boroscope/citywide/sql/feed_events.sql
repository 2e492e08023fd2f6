-- The clean rows of all feeds in one table, under their common borough names.
-- uses: latest_requests, distinct_counts, placed_collisions
SELECT * REPLACE (regexp_replace(trim(borough, ' '), '^Staten Is$', 'Staten Island') AS borough)
FROM (
    SELECT 'request' AS kind, borough, year, month, created_date AS instant FROM latest_requests
    UNION ALL BY NAME
    SELECT 'count' AS kind, borough, year, month, slot AS instant, volume FROM distinct_counts
    UNION ALL BY NAME
    SELECT 'crash' AS kind, borough, year, month, crashed_at AS instant, persons_injured
    FROM placed_collisions
)
