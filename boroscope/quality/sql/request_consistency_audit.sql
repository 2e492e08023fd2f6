-- uses: latest_requests
WITH judged AS (
    SELECT
        nullif(upper(regexp_replace(trim(agency, ' '), ' +', ' ', 'g')), '') AS agency,
        nullif(upper(trim(status, ' ')), '') = 'CLOSED' AS says_closed,
        says_closed AND closed_date IS NULL AS lacks_date,
        NOT says_closed AND closed_date IS NOT NULL AS has_date,
        closed_date < created_date AS is_swapped,
        epoch_us(greatest(created_date, closed_date)) > epoch_us(published_at) AS is_ahead
    FROM latest_requests
)
SELECT
    agency,
    count(*) AS requests,
    count(*) FILTER (lacks_date) AS closed_without_date,
    count(*) FILTER (has_date) AS open_with_date,
    count(*) FILTER (is_swapped) AS closed_before_created,
    count(*) FILTER (is_ahead) AS dated_after_published,
    count(*) FILTER (lacks_date OR has_date OR is_swapped OR is_ahead) AS doubtful,
    doubtful / requests AS doubtful_share
FROM judged
GROUP BY agency
