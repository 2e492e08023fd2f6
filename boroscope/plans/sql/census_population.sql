-- Residents per borough at the 2020 census.
SELECT borough, population::BIGINT AS population
FROM (
    VALUES
        ('Manhattan', 1694251),
        ('Brooklyn', 2736074),
        ('Queens', 2405464),
        ('Bronx', 1472654),
        ('Staten Island', 495747)
) AS census (borough, population)
