-- uses: distinct_counts
WITH named AS (
    SELECT
        id, slot, year, volume, id IS NOT NULL AND slot IS NOT NULL AS is_placed,
        if(borough = 'Staten Is', 'Staten Island', borough) AS borough
    FROM distinct_counts
),
ranked AS (
    SELECT
        *,
        if(is_placed, row_number() OVER highest_first, NULL) AS place,
        if(is_placed, dense_rank() OVER highest_first, NULL) AS level
    FROM named
    WINDOW highest_first AS (PARTITION BY borough, id, slot ORDER BY volume DESC)
)
SELECT
    borough, year,
    count(*) FILTER (place = 1) AS slots,
    count(*) FILTER (place = 2) AS repeated_slots,
    count(DISTINCT (id, slot)) FILTER (level = 2) AS corrected_slots,
    sum(volume)::BIGINT AS total_volume,
    sum(if(place > 1, volume, 0))::BIGINT AS surplus_volume,
    surplus_volume / nullif(total_volume, 0) AS surplus_share
FROM ranked
GROUP BY borough, year
