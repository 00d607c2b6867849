-- Two years of NAVs beside the rebased index.
SELECT fund_id, nav_date, nav_acc, close_price / arg_min(close_price, nav_date) OVER w AS benchmark,
    max(nav_date) OVER w AS latest_date
FROM nav_points
JOIN index_daily ON trade_date = nav_date AND index_id = 'LARGE' AND close_price > 0
WHERE nav_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01'
WINDOW w AS (PARTITION BY fund_id)
