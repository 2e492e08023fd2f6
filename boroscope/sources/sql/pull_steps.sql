-- Each pull walked page by page: a row for its start, and one after each page that it read.
WITH RECURSIVE usable AS (
    SELECT DISTINCT ON (pull_id, page_offset)
        pull_id, page_offset, json_extract(page, '$[*]') AS page
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS page FROM feed_pages)
    WHERE http_status = 200
        AND json_type(page) = 'ARRAY'
        AND list_has_all(['OBJECT'], json_type(page, '$[*]'))
    ORDER BY page_id DESC
),
steps AS (
    SELECT
        pull_id, feed, row_limit, page_size,
        0::BIGINT AS pages,
        []::JSON[] AS taken,
        0::BIGINT AS records,
        CASE
            WHEN feed NOT IN ('requests', 'traffic', 'collisions')
                OR least(row_limit, page_size) < 1
                THEN 'rejected'
        END AS ending
    FROM feed_pulls
    UNION ALL
    SELECT
        pull_id, feed, row_limit, page_size,
        pages + 1,
        page[:least(page_size, row_limit - records)] AS now_taken,
        records + len(now_taken),
        CASE
            WHEN records + len(now_taken) = row_limit THEN 'limit_reached'
            WHEN len(now_taken) < page_size THEN 'complete'
        END
    FROM steps
    JOIN usable USING (pull_id)
    WHERE ending IS NULL AND page_offset = pages * page_size
)
SELECT * FROM steps
