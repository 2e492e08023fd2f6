-- Every landed line, with its record if it is one JSON object.
SELECT
    *,
    regexp_full_match(raw_line, '\s*') AS is_blank,
    CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END
        AS record,
    CASE
        WHEN json_type(record, '$.row_id') LIKE '%BIGINT'
            THEN try_cast(record ->> 'row_id' AS BIGINT)
    END AS row_id
FROM landing_lines
