-- uses: published_versions
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY unique_key ORDER BY row_id)
            - row_number() OVER (PARTITION BY unique_key, status, agency ORDER BY row_id) AS island
    FROM published_versions
)
SELECT
    unique_key,
    row_number() OVER spells::INT AS spell,
    status, agency,
    count(*) AS versions,
    timezone('UTC', arg_min(published_at, row_id)) AS valid_from,
    lead(valid_from) OVER spells AS valid_to
FROM islands
GROUP BY unique_key, status, agency, island
WINDOW spells AS (PARTITION BY unique_key ORDER BY min(row_id))
