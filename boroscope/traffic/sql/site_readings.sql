-- The highest volume of each block, direction and slot.
-- uses: typed_traffic
SELECT
    regexp_replace(borough, '^Staten Is$', 'Staten Island') AS borough,
    upper(regexp_replace(trim(segmentid, ' '), ' +', ' ', 'g')) AS segment,
    upper(regexp_replace(trim(direction, ' '), ' +', ' ', 'g')) AS direction,
    slot,
    max(volume) AS volume
FROM typed_traffic
WHERE volume >= 0 AND slot IS NOT NULL AND borough IS NOT NULL
    AND trim(segmentid, ' ') <> '' AND trim(direction, ' ') <> ''
GROUP BY ALL
