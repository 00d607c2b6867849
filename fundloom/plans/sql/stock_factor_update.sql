-- The factors after the cut.
SELECT * FROM stock_factors WHERE trade_date BETWEEN DATE '2024-11-30' AND DATE '2024-12-31'
