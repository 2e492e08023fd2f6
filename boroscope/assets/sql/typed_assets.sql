-- Every asset with its kind in plain form, its dates and numbers read, and whether it is located.
SELECT
    *,
    abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) AS located
FROM (
    SELECT
        asset_id,
        nullif(upper(regexp_replace(trim(kind, ' '), ' +', ' ', 'g')), '') AS kind,
        try_cast(
            regexp_extract(
                COLUMNS('^l.*itude$'), '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1
            ) AS DOUBLE
        ) AS "\0",
        try_cast(
            regexp_extract(COLUMNS('^.*_date$'), '(?s)^\s*(\d{4}-\d\d-\d\d)([T ].*)?\s*$', 1)
            AS DATE
        ) AS "\0"
    FROM infrastructure_assets
)
