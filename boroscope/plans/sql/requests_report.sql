-- uses: complaint_volume_by_borough, monthly_complaint_trend
-- uses: hourly_complaint_heatmap, top_complaint_types
SELECT
    'complaint_volume_by_borough' AS result, borough AS label, total_complaints AS complaints, rank
FROM complaint_volume_by_borough
UNION ALL
SELECT 'monthly_complaint_trend', printf('%d-%02d', year, month), count, NULL
FROM monthly_complaint_trend
UNION ALL
SELECT
    'hourly_complaint_heatmap',
    printf('%s %02d:00', ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day_of_week], hour),
    count,
    NULL
FROM hourly_complaint_heatmap
UNION ALL
SELECT 'top_complaint_types', complaint_type, count, NULL FROM top_complaint_types
