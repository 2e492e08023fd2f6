-- uses: street_totals
SELECT *, collisions / nullif(daily_volume, 0) * 1000 AS collisions_per_1000_daily
FROM street_totals
WHERE collisions > 0
