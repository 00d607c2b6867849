-- The fall below the running peak.
SELECT *, min(drawdown) OVER (PARTITION BY fund_id ORDER BY nav_date) AS max_drawdown
FROM (
    SELECT fund_id, nav_date, max(nav_acc) OVER (PARTITION BY fund_id ORDER BY nav_date) AS peak,
        nav_acc / peak - 1 AS drawdown
    FROM nav_points
)
