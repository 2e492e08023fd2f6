-- Every raw count with its integers read, its borough cleaned, and its slot if that is real.
WITH integers AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(COLUMNS('^(vol|yr|m|d|hh|mm)$'), '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
                THEN try_cast(trunc(try_cast(COLUMNS('^(vol|yr|m|d|hh|mm)$') AS DOUBLE)) AS INT)
        END AS "\1_value"
    FROM traffic_counts
)
SELECT
    id, yr, m, d, hh, mm, vol, boro, direction, fromst, tost, street, segmentid,
    vol_value AS volume, yr_value AS year, m_value AS month, d_value AS day, hh_value AS hour,
    array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim(boro, ' '), ' ')], ' ')
        AS borough,
    CASE
        WHEN year BETWEEN 1 AND 9999 AND hour BETWEEN 0 AND 23 AND mm_value IN (0, 15, 30, 45)
            THEN try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE)
                + to_minutes(hour * 60 + mm_value)
    END AS slot
FROM integers
