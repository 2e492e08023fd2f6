-- The clean counts with their slots.
-- uses: typed_traffic
SELECT DISTINCT * EXCLUDE (street, segmentid)
FROM typed_traffic
WHERE volume >= 0 AND year IS NOT NULL
