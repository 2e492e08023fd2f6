-- Every version with a key once, valid or not, from the first delivery that holds it.
-- uses: request_deliveries
SELECT DISTINCT ON (row_id) *
FROM request_deliveries
WHERE unique_key IS NOT NULL
ORDER BY is_update
