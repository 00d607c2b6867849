-- The returns of the series (id, fund_id, week_date, nav_acc) in the argument on shared weeks.
SELECT id, fund_id, week_date,
    nav_acc / lag(nav_acc) OVER (PARTITION BY id, fund_id ORDER BY week_date) - 1 AS r
FROM (
    SELECT * FROM argument
    QUALIFY count(nav_acc) OVER (PARTITION BY id, week_date)
        = count(DISTINCT fund_id) OVER (PARTITION BY id)
)
