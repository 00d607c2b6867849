-- The main strategy indices side by side, carried forward.
SELECT week_date, last(COLUMNS(* EXCLUDE (week_date)) IGNORE NULLS) OVER (ORDER BY week_date)
FROM (SELECT strategy, week_date, index_value FROM strategy_index_build)
PIVOT (max(index_value) FOR strategy IN (
    'long_only', 'long_short', 'event_driven', 'other_equity', 'alpha',
    'fixed_income', 'money_market', 'cta', 'arbitrage', 'macro'
))
