-- uses: pull_steps
SELECT DISTINCT ON (pull_id)
    pull_id, feed, coalesce(ending, 'failed') AS state, pages, records,
    CASE WHEN ending IS NULL THEN pages * page_size END AS resume_offset
FROM pull_steps
ORDER BY pages DESC
