-- uses: request_upsert
WITH first_table AS (
    SELECT DISTINCT ON (unique_key) * FROM request_versions WHERE NOT is_update ORDER BY row_id DESC
)
SELECT
    borough, year, month,
    count(*) FILTER (change IS NULL) AS count_before,
    count(change) AS count_after
FROM (FROM first_table UNION ALL BY NAME FROM request_upsert)
GROUP BY ALL
