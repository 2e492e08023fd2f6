-- uses: clean_collisions
WITH corners AS (
    SELECT
        *,
        list_sort([
            nullif(upper(regexp_replace(trim(street, ' '), ' +', ' ', 'g')), '')
            FOR street IN [on_street_name, cross_street_name]
        ]) AS streets,
        streets[1] AS street_a,
        streets[2] AS street_b
    FROM clean_collisions
)
SELECT
    borough,
    row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, street_a, street_b)::INT
        AS position,
    street_a, street_b,
    count(*) AS collisions,
    coalesce(sum(persons_injured), 0)::BIGINT AS injured,
    coalesce(sum(persons_killed), 0)::BIGINT AS killed
FROM corners
WHERE street_a <> street_b
GROUP BY borough, street_a, street_b
QUALIFY position <= 20
