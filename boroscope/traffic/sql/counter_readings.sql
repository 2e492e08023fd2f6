-- The highest volume of each counter and slot.
-- uses: distinct_counts
SELECT id, slot, max(volume) AS volume
FROM distinct_counts
WHERE id IS NOT NULL AND slot IS NOT NULL
GROUP BY ALL
