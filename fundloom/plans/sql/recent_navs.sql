-- Each fund's five latest points.
SELECT fund_id, nav_date,
    row_number() OVER (PARTITION BY fund_id ORDER BY nav_date DESC)::INTEGER AS recency,
    nav, nav_acc, past_return
FROM nav_points
JOIN nav_returns USING (fund_id, nav_date)
QUALIFY recency <= 5
