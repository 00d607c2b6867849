-- The worst fall of every rotation of each portfolio's aligned returns.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, fund_id ORDER BY week_date) - 1 AS n,
        count(*) OVER (PARTITION BY portfolio_id, fund_id) AS size
    FROM aligned_fund_returns
), grown AS (
    SELECT portfolio_id, path_no, (n - path_no + size) % size AS step,
        product(1 + week_return)
            OVER (PARTITION BY portfolio_id, fund_id, path_no ORDER BY step) AS g
    FROM (SELECT *, unnest(range(size))::INTEGER AS path_no FROM numbered)
), levels AS (
    SELECT portfolio_id, path_no, step, avg(g) AS level,
        max(avg(g)) OVER (PARTITION BY portfolio_id, path_no ORDER BY step) AS peak
    FROM grown
    GROUP BY portfolio_id, path_no, step
)
SELECT portfolio_id, path_no, min(level / peak - 1) AS max_drawdown,
    arg_max(level, step) AS final_value
FROM levels
GROUP BY ALL
