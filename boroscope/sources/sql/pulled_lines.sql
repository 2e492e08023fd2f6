-- The records of all finished pulls, as landed lines.
-- uses: pull_steps
SELECT feed, unnest(taken)::VARCHAR AS raw_line
FROM pull_steps
WHERE pull_id IN (SELECT pull_id FROM pull_steps WHERE ending IS NOT NULL)
