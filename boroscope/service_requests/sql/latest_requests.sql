-- The latest valid version of each request, with all its columns.
-- uses: request_versions
SELECT DISTINCT ON (unique_key) * FROM request_versions ORDER BY row_id DESC NULLS LAST
