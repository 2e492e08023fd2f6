-- uses: clean_collisions
WITH streets AS (
    SELECT
        if(borough = 'Staten Is', 'Staten Island', borough) AS borough,
        upper(regexp_replace(trim(on_street_name, ' '), ' +', ' ', 'g')) AS street,
        count(*) AS collisions,
        (sum(greatest(persons_injured, 0)) + sum(greatest(persons_killed, 0)))::BIGINT AS casualties
    FROM clean_collisions
    WHERE trim(on_street_name, ' ') <> ''
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER worst_first AS rank,
    sum(casualties) OVER worst_first / sum(casualties) OVER (PARTITION BY borough)
        AS cumulative_share
FROM streets
WINDOW worst_first AS (PARTITION BY borough ORDER BY casualties DESC, collisions DESC, street)
QUALIFY sum(casualties) OVER worst_first - casualties
    < sum(casualties) OVER (PARTITION BY borough) / 2
