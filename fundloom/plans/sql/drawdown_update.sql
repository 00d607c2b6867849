-- Each fund's maximum drawdown at the cut and over all its points.
SELECT fund_id, round(max(fall) FILTER (nav_date <= DATE '2024-06-30'), 4) AS stored_drawdown,
    count(*) FILTER (nav_date > DATE '2024-06-30') AS new_points, max(peak) AS peak,
    round(max(fall), 4) AS max_drawdown
FROM (SELECT *, 0 - drawdown AS fall FROM drawdown_curve)
GROUP BY fund_id
