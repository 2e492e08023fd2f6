-- uses: request_asset_matching
WITH served AS (
    SELECT *, least(retired_date, last_day + 1) - greatest(installed_date, first_day) AS served_days
    FROM typed_assets, (SELECT min(day) AS first_day, max(day) AS last_day FROM fault_reports)
    WHERE located AND kind IN ('LAMP', 'SIGNAL', 'MAIN') AND first_day IS NOT NULL
),
faulty AS (
    SELECT asset_id, count(DISTINCT day) AS faulty_days
    FROM request_asset_matching JOIN fault_reports USING (row_id)
    GROUP BY asset_id
)
SELECT
    kind, (year(installed_date) // 10 * 10)::INT AS decade,
    count(*) AS assets,
    sum(served_days) / 365.25 AS service_years,
    coalesce(sum(faulty_days), 0)::BIGINT AS faults,
    100 * faults / service_years AS faults_per_100_years
FROM served LEFT JOIN faulty USING (asset_id)
WHERE served_days > 0
GROUP BY 1, 2
