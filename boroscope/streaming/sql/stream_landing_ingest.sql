-- uses: landed_records
SELECT
    feed, file_name,
    count(record) AS cached_rows,
    count(*) FILTER (record IS NULL AND NOT is_blank) AS corrupt_rows,
    count(*) FILTER (is_blank) AS blank_rows
FROM landed_records
WHERE feed IN ('requests', 'traffic', 'collisions')
GROUP BY ALL
