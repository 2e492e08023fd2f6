-- uses: typed_requests, typed_traffic, typed_collisions
WITH counts (feed, total, field_name, present, readable) AS (
    SELECT
        'requests',
        count(*),
        unnest(['created_date', 'closed_date', 'latitude', 'longitude']),
        unnest([count(created_date), count(closed_date), count(latitude), count(longitude)]),
        unnest([count(created_at), count(closed_at), count(latitude_value), count(longitude_value)])
    FROM typed_requests
    UNION ALL
    SELECT
        'traffic',
        count(*),
        unnest(['vol', 'yr', 'm', 'd', 'hh']),
        unnest([count(vol), count(yr), count(m), count(d), count(hh)]),
        unnest([count(volume), count(year), count(month), count(day), count(hour)])
    FROM typed_traffic
    UNION ALL
    SELECT
        'collisions',
        count(*),
        unnest([
            'crash_date', 'latitude', 'longitude',
            'number_of_persons_injured', 'number_of_persons_killed'
        ]),
        unnest([
            count(crash_date), count(latitude), count(longitude),
            count(number_of_persons_injured), count(number_of_persons_killed)
        ]),
        unnest([
            count(crash_day), count(latitude_value), count(longitude_value),
            count(persons_injured), count(persons_killed)
        ])
    FROM typed_collisions
)
SELECT
    feed, field_name,
    total - present AS null_rows,
    readable AS readable_rows,
    present - readable AS unreadable_rows
FROM counts
