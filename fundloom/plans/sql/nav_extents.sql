-- Each fund's first and last point.
SELECT fund_id, min(nav_date) AS first_date, max(nav_date) AS last_date,
    first(nav_acc ORDER BY nav_date) AS first_value, last(nav_acc ORDER BY nav_date) AS last_value
FROM nav_points
GROUP BY fund_id
