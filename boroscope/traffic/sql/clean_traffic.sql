-- uses: distinct_counts
SELECT * EXCLUDE (slot) FROM distinct_counts
