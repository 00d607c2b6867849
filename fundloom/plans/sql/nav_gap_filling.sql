-- Each fund on its own dates and the trading days between them.
WITH spans AS (
    SELECT fund_id, min(nav_date) AS low, max(nav_date) AS high,
        arg_min(nav_acc, nav_date) FILTER (nav_acc > 0) AS opening
    FROM fund_navs
    GROUP BY fund_id
), grid AS (
    SELECT fund_id AS id, nav_date AS grid_date, nav_acc AS level
    FROM (
        SELECT fund_id, nav_date FROM fund_navs
        UNION
        SELECT fund_id, trade_date FROM spans JOIN trading_days ON trade_date BETWEEN low AND high
    )
    LEFT JOIN nav_points USING (fund_id, nav_date)
)
SELECT fund_id, grid_date, level IS NOT NULL AS observed,
    coalesce(last(level IGNORE NULLS) OVER (PARTITION BY id ORDER BY grid_date),
        opening) AS carried,
    filled AS interpolated
FROM interpolated_series(grid)
JOIN spans ON fund_id = id AND opening IS NOT NULL
