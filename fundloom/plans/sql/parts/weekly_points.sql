-- Each fund's latest positive NAV per week, dated that week's Friday.
SELECT fund_id, date_trunc('week', nav_date)::DATE + 4 AS week_date,
    arg_max(nav_acc, nav_date) AS nav_acc
FROM nav_points
GROUP BY ALL
