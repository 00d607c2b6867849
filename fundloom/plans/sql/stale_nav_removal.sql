-- Weekly points that differ from the one before.
SELECT * FROM weekly_points
QUALIFY nav_acc != lag(nav_acc, 1, 0) OVER (PARTITION BY fund_id ORDER BY week_date)
