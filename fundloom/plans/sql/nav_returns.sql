-- Backward and forward returns and the rebased value.
SELECT fund_id, nav_date, coalesce(nav_acc / lag(nav_acc) OVER w - 1, 0) AS past_return,
    coalesce(lead(nav_acc) OVER w / nav_acc - 1, 0) AS next_return,
    nav_acc / first(nav_acc) OVER w AS rebased_value
FROM nav_points
WINDOW w AS (PARTITION BY fund_id ORDER BY nav_date)
