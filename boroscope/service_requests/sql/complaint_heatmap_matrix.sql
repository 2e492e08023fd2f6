-- uses: latest_requests
PIVOT (
    SELECT
        day_of_week::INT AS day_of_week,
        ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day_of_week] AS day_label,
        printf('h%02d', hour) AS cell
    FROM range(1, 8) AS week (day_of_week)
    LEFT JOIN latest_requests USING (day_of_week)
)
ON cell IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
)
USING count(*)
ORDER BY day_of_week
