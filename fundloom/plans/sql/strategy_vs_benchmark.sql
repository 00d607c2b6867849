-- Two strategy indices beside their rebased benchmarks.
SELECT strategy, week_date, index_value, pairs.index_id,
    last(close_price IGNORE NULLS) OVER w / first(close_price IGNORE NULLS) OVER w AS benchmark
FROM strategy_index_build
JOIN (VALUES ('alpha', 'LARGE'), ('fixed_income', 'BOND')) pairs(strategy, index_id)
    USING (strategy)
LEFT JOIN index_daily i ON i.index_id = pairs.index_id AND trade_date = week_date
    AND close_price > 0
WINDOW w AS (PARTITION BY strategy ORDER BY week_date)
