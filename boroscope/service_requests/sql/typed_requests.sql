-- Every raw request with its times and numbers read and its borough cleaned.
SELECT
    *,
    CASE
        WHEN NOT regexp_full_match(
            COLUMNS('^(created|closed)_date$'),
            '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?\s*'
        ) THEN NULL
        WHEN regexp_matches(COLUMNS('^(created|closed)_date$'), 'Z|[+-]\d\d:')
            THEN timezone('UTC', try_cast(COLUMNS('^(created|closed)_date$') AS TIMESTAMPTZ))
        ELSE try_cast(trim(COLUMNS('^(created|closed)_date$')) AS TIMESTAMP)
    END AS "\1_at",
    CASE
        WHEN regexp_full_match(COLUMNS('^l.*itude$'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(COLUMNS('^l.*itude$') AS DOUBLE))
            THEN try_cast(COLUMNS('^l.*itude$') AS DOUBLE)
    END AS "\0_value",
    CASE
        WHEN upper(borough) = 'STATEN IS' THEN 'Staten Island'
        ELSE array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(borough, ' ')], ' ')
    END AS borough_name,
    nullif(upper(regexp_replace(trim(incident_address, ' '), ' +', ' ', 'g')), '') AS address
FROM service_requests
