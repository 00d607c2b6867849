-- The value of every rotation of each fund's weekly returns, step by step.
WITH gains AS (
    SELECT fund_id, nav_acc / lag(nav_acc) OVER w AS growth, row_number() OVER w - 2 AS n,
        count(*) OVER (PARTITION BY fund_id) - 1 AS size
    FROM weekly_points
    WINDOW w AS (PARTITION BY fund_id ORDER BY week_date)
)
SELECT fund_id, ((n - path_no + size) % size + 1)::INTEGER AS step,
    product(growth) OVER (PARTITION BY fund_id, path_no ORDER BY step) AS level
FROM (SELECT *, unnest(range(size)) AS path_no FROM gains WHERE n >= 0)
