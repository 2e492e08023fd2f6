-- uses: latest_requests
WITH notes AS (
    SELECT
        row_id, agency,
        if(resolution_hours >= 0, resolution_hours, NULL) AS wait,
        count(*) OVER (PARTITION BY agency) AS all_notes,
        regexp_replace(resolution_description, '\d+', '#', 'g') AS masked,
        regexp_replace(masked, '([.!?:])\s+', '\1' || chr(10), 'g') AS one_per_line,
        regexp_split_to_array(one_per_line, '[\r\n]+') AS pieces
    FROM latest_requests
    WHERE resolution_description IS NOT NULL AND year(closed_date) < 2099
),
sentences AS (
    SELECT DISTINCT
        row_id, agency, wait, all_notes,
        upper(regexp_replace(trim(unnest(pieces), ' '), ' +', ' ', 'g')) AS sentence
    FROM notes
)
SELECT
    agency,
    row_number() OVER (PARTITION BY agency ORDER BY count(*) DESC, sentence)::INT AS position,
    sentence,
    count(*) AS requests,
    count(*) / all_notes AS share,
    avg(wait) AS avg_hours
FROM sentences
WHERE sentence <> '' AND sentence NOT LIKE '%:'
GROUP BY agency, sentence, all_notes
QUALIFY position <= 10
