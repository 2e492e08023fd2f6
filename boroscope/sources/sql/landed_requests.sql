-- The landed requests that are not corrupt.
-- uses: ingest_requests
SELECT *, NULL::VARCHAR AS incident_address FROM ingest_requests WHERE corrupt_record IS NULL
