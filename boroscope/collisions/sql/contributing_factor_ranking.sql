-- uses: clean_collisions
WITH causes AS (
    SELECT DISTINCT
        row_id, borough, persons_injured, persons_killed,
        count(*) OVER (PARTITION BY borough) AS crashes,
        unnest([
            upper(regexp_replace(trim(cause, ' '), ' +', ' ', 'g'))
            FOR cause IN [contributing_factor_vehicle_1, contributing_factor_vehicle_2]
        ]) AS factor
    FROM clean_collisions
)
SELECT
    borough, factor,
    count(*) AS collisions,
    coalesce(sum(persons_injured), 0)::BIGINT AS injured,
    coalesce(sum(persons_killed), 0)::BIGINT AS killed,
    count(*) / any_value(crashes) AS share,
    rank() OVER (PARTITION BY borough ORDER BY count(*) DESC)::INT AS rank
FROM causes
WHERE factor <> ''
GROUP BY borough, factor
