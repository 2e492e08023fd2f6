-- The records of the landed export, under the names of the raw table.
-- uses: landed_records
SELECT
    CASE
        WHEN json_type(record, '$."Row ID"') LIKE '%BIGINT'
            THEN try_cast(record ->> 'Row ID' AS BIGINT)
    END AS row_id,
    record ->> 'Unique Key' AS unique_key,
    record ->> 'CREATED DATE' AS created_date,
    record ->> 'Closed Date' AS closed_date,
    record ->> 'Agency' AS agency,
    record ->> 'Complaint Type' AS complaint_type,
    record ->> 'Status' AS status,
    record ->> 'Borough' AS borough,
    record ->> 'Latitude' AS latitude,
    record ->> 'Longitude' AS longitude,
    NULL::VARCHAR AS incident_address
FROM landed_records
WHERE feed = 'requests_export' AND record IS NOT NULL
