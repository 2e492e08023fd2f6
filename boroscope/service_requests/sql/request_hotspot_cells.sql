-- uses: latest_requests
WITH per_type AS (
    SELECT
        borough,
        floor(latitude * 500)::INT AS cell_y,
        floor(longitude * 500)::INT AS cell_x,
        complaint_type,
        count(*) AS n
    FROM latest_requests
    WHERE located
    GROUP BY ALL
)
SELECT
    borough,
    row_number() OVER (PARTITION BY borough ORDER BY sum(n) DESC, cell_y, cell_x)::INT AS position,
    cell_y, cell_x,
    sum(n)::BIGINT AS requests,
    sum(n) / sum(sum(n)) OVER (PARTITION BY borough) AS borough_share,
    any_value(complaint_type ORDER BY n DESC, complaint_type) AS top_complaint_type
FROM per_type
GROUP BY borough, cell_y, cell_x
QUALIFY position <= 20
