-- uses: collision_versions
SELECT DISTINCT ON (collision_id) * FROM collision_versions ORDER BY row_id DESC NULLS LAST
