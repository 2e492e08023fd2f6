-- uses: pull_steps
SELECT
    pull_id,
    unnest(range(records - len(taken), records)) AS position,
    feed,
    unnest(taken) ->> CASE feed
        WHEN 'requests' THEN 'unique_key'
        WHEN 'traffic' THEN 'id'
        ELSE 'collision_id'
    END AS record_key
FROM pull_steps
WHERE pull_id IN (SELECT pull_id FROM pull_steps WHERE ending IS NOT NULL)
