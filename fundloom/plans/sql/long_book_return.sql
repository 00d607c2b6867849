-- The change in estimated assets that the hedges don't explain.
WITH daily AS (
    SELECT fund_id, nav_date, median(if(weight >= 0.002, market_value / weight, NULL)) AS estimate,
        coalesce(sum(cost_value - market_value) FILTER (sec_type = 1), 0) AS level
    FROM analysis_lines
    GROUP BY ALL
), carried AS (
    SELECT fund_id, nav_date, last(estimate IGNORE NULLS) OVER w AS assets,
        level - lag(level, 1, 0) OVER w AS hedge_profit
    FROM daily
    WINDOW w AS (PARTITION BY fund_id ORDER BY nav_date)
)
SELECT *,
    (assets - lag(assets, 1, assets) OVER (PARTITION BY fund_id ORDER BY nav_date) - hedge_profit)
        / nullif(assets, 0) AS long_return
FROM carried
