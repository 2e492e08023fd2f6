-- uses: request_versions
WITH firsts AS (
    SELECT DISTINCT ON (unique_key)
        borough, created_date::DATE AS day, timezone('UTC', published_at)::DATE AS published_day
    FROM request_versions
    ORDER BY published_at, row_id
),
feed AS (SELECT min(published_day) AS first_day, max(published_day) - 1 AS today FROM firsts),
known AS (
    SELECT
        borough, today - day AS age, greatest(published_day - day, 0) AS delay,
        day >= first_day AS is_live
    FROM firsts, feed
    WHERE delay <= age
),
steps AS (
    SELECT reached, count(*) FILTER (delay < reached) / count(*) AS share_out_before
    FROM (SELECT DISTINCT delay AS reached FROM known)
    JOIN known ON is_live AND reached BETWEEN delay AND age
    GROUP BY reached
),
ages AS (
    SELECT age, coalesce(product(share_out_before), 1) AS completeness
    FROM range(365) AS ages(age)
    LEFT JOIN steps ON reached > age
    GROUP BY age
),
boroughs AS (
    SELECT
        borough,
        count(*) FILTER (is_live AND age < 365)
            / (SELECT nullif(sum(completeness), 0) FROM ages, feed WHERE age <= today - first_day)
            AS usual_rate
    FROM known
    GROUP BY borough
)
SELECT
    borough,
    (SELECT today FROM feed) - age::INT AS day,
    coalesce(published, 0) AS published_requests,
    completeness,
    published_requests + (1 - completeness) * usual_rate AS estimated_requests
FROM (FROM boroughs, ages WHERE age < 90)
LEFT JOIN (SELECT borough, age, count(*) AS published FROM known GROUP BY ALL) USING (borough, age)
