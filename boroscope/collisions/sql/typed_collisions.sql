-- Every raw crash report with its date, clock, numbers and integers read.
SELECT
    *,
    try_cast(regexp_extract(crash_date, '(?s)^\s*(\d{4}-\d\d-\d\d)([T ].*)?\s*$', 1) AS DATE)
        AS crash_day,
    CASE
        WHEN regexp_full_match(crash_time, '\s*([01]?\d|2[0-3]):[0-5]\d\s*')
            THEN crash_day + try_cast(trim(crash_time) AS TIME)
    END AS crashed_at,
    CASE
        WHEN regexp_full_match(COLUMNS('^l.*itude$'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(COLUMNS('^l.*itude$') AS DOUBLE))
            THEN try_cast(COLUMNS('^l.*itude$') AS DOUBLE)
    END AS "\0_value",
    CASE
        WHEN regexp_full_match(COLUMNS('^number_of_(.*)$'), '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
            THEN try_cast(trunc(try_cast(COLUMNS('^number_of_(.*)$') AS DOUBLE)) AS INT)
    END AS "\1",
    [
        name FOR name IN ['Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island', 'Staten Is']
        IF upper(name) = upper(borough)
    ][1] AS borough_name
FROM collisions
