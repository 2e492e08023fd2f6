-- uses: clean_collisions
SELECT borough, on_street_name, count(*) AS collisions
FROM clean_collisions
WHERE on_street_name IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 50
ORDER BY count(*) DESC, borough, on_street_name
LIMIT 20
