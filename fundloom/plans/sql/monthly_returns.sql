-- The return to each month's last point.
SELECT * EXCLUDE (opening),
    nav_acc / coalesce(lag(nav_acc) OVER (PARTITION BY fund_id ORDER BY month_start), opening) - 1
        AS month_return
FROM (
    SELECT fund_id, date_trunc('month', nav_date)::DATE AS month_start, max(nav_date) AS last_date,
        arg_max(nav_acc, nav_date) AS nav_acc, arg_min(nav_acc, nav_date) AS opening
    FROM nav_points
    GROUP BY ALL
)
