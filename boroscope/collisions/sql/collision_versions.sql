-- Every valid version of every crash, in its clean form.
-- uses: typed_collisions
SELECT
    row_id, collision_id, crash_day AS crash_date, crash_time, borough_name AS borough, zip_code,
    latitude_value AS latitude, longitude_value AS longitude, on_street_name, cross_street_name,
    number_of_persons_injured, number_of_persons_killed,
    contributing_factor_vehicle_1, contributing_factor_vehicle_2,
    vehicle_type_code1, vehicle_type_code2, persons_injured, persons_killed,
    year(crash_day)::INT AS year, month(crash_day)::INT AS month
FROM typed_collisions
WHERE crash_day IS NOT NULL AND borough_name IS NOT NULL
