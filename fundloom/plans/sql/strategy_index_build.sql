-- The compounded mean weekly return of each strategy's funds.
WITH gains AS (
    SELECT *, nav_acc / lag(nav_acc) OVER (PARTITION BY fund_id ORDER BY week_date) - 1 AS r
    FROM weekly_points
)
SELECT strategy, week_date, count(*) AS fund_count, avg(r) AS mean_return,
    product(1 + avg(r)) OVER (PARTITION BY strategy ORDER BY week_date) AS index_value
FROM gains
JOIN funds USING (fund_id)
WHERE r IS NOT NULL AND strategy IS NOT NULL
GROUP BY strategy, week_date
