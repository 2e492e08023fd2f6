-- uses: published_versions
WITH steps AS (
    SELECT
        unique_key,
        lag(name) OVER history AS from_agency,
        name AS to_agency,
        (floor(epoch(published_at)) - floor(epoch(lag(published_at) OVER history))) / 3600 AS wait
    FROM (
        SELECT *, nullif(upper(regexp_replace(trim(agency, ' '), ' +', ' ', 'g')), '') AS name
        FROM published_versions
    )
    WHERE name IS NOT NULL
    WINDOW history AS (PARTITION BY unique_key ORDER BY row_id)
)
SELECT
    from_agency, to_agency,
    count(*) AS handoffs,
    count(DISTINCT unique_key) AS requests,
    avg(wait) AS avg_hours
FROM steps
WHERE from_agency <> to_agency
GROUP BY from_agency, to_agency
