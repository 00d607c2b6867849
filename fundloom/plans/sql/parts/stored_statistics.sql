-- The statistics of the fund master, from the NAV rows in the argument.
WITH steps AS (
    SELECT fund_id, nav_date, nav_acc, nav_acc / lag(nav_acc) OVER w - 1 AS r,
        1 - nav_acc / max(nav_acc) OVER w AS fall
    FROM argument
    WHERE nav_acc > 0
    WINDOW w AS (PARTITION BY fund_id ORDER BY nav_date)
), spans AS (
    SELECT fund_id, 365 / (max(nav_date) - min(nav_date)) AS per_year,
        arg_max(nav_acc, nav_date) / arg_min(nav_acc, nav_date) AS growth,
        round(stddev_pop(r), 4) AS deviation, round(max(fall), 4) AS fall
    FROM steps
    GROUP BY fund_id
    HAVING count(*) > 1
), latest AS (
    SELECT fund_id, max(nav_date) AS latest_nav_date, arg_max(nav_acc, nav_date) AS latest_nav_acc
    FROM argument
    WHERE nav_acc IS NOT NULL AND fund_id IN (SELECT fund_id FROM funds)
    GROUP BY fund_id
), unchecked AS (
    SELECT l.*, if(s.fund_id IS NULL, 0, latest_nav_acc ** per_year - 1) AS annual_return,
        coalesce(fall, 0) AS max_drawdown,
        if(s.fund_id IS NULL, 0,
            (growth ** per_year - 1.03) / nullif(round(deviation * sqrt(per_year), 4), 0)) AS sharpe
    FROM latest l
    LEFT JOIN spans s ON s.fund_id = l.fund_id AND latest_nav_acc > 0
)
SELECT * REPLACE (
    if(isfinite(annual_return), annual_return, NULL) AS annual_return,
    if(isfinite(sharpe), sharpe, NULL) AS sharpe
)
FROM unchecked
