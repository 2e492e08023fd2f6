WITH judged AS (
    SELECT
        *,
        coalesce(
            http_status = 200
                AND json_type(page) = 'ARRAY'
                AND list_has_all(['OBJECT'], json_type(page, '$[*]')),
            false
        ) AS usable
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS page FROM feed_pages)
),
compared AS (
    SELECT
        *,
        page_id = min(page_id) OVER same_page AS is_first,
        count(DISTINCT body) FILTER (usable) OVER same_page AS usable_bodies
    FROM judged
    WINDOW same_page AS (PARTITION BY pull_id, page_offset)
)
SELECT
    feed,
    count(*) AS answers,
    count(*) FILTER (http_status = 200 AND NOT usable) AS malformed,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status NOT IN (200, 429)) AS other_errors,
    count(*) FILTER (is_first) AS pages,
    count(*) FILTER (is_first AND NOT usable AND usable_bodies > 0) AS recovered_pages,
    count(*) FILTER (is_first AND usable_bodies = 0) AS lost_pages,
    count(*) FILTER (is_first AND usable_bodies > 1) AS shifting_pages
FROM compared
LEFT JOIN feed_pulls USING (pull_id)
GROUP BY feed
