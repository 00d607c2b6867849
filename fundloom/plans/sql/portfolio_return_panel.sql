-- Each portfolio with its current tranches and the benchmark, rebased on its own dates.
WITH own AS (
    SELECT fund_id AS portfolio_id, nav_date, nav_acc
    FROM nav_points
    WHERE fund_id IN (SELECT portfolio_id FROM snapshot_rows)
        AND nav_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01'
), known AS (
    SELECT portfolio_id, 'portfolio' AS series_type, portfolio_id AS series_id, nav_date,
        nav_acc AS level
    FROM own
    UNION
    SELECT portfolio_id, 'tranche', tranche_id, nav_date, tranche_nav
    FROM own
    JOIN snapshot_rows USING (portfolio_id)
    JOIN weekly_postings USING (tranche_id)
    WHERE is_latest AND week_date = nav_date
    UNION
    SELECT portfolio_id, 'benchmark', index_id, nav_date, close_price
    FROM own
    JOIN index_daily ON trade_date = nav_date AND index_id = 'LARGE' AND close_price > 0
), grid AS (
    SELECT *, [portfolio_id, series_type, series_id] AS id, nav_date AS grid_date
    FROM (SELECT DISTINCT portfolio_id, series_type, series_id FROM known)
    JOIN own USING (portfolio_id)
    LEFT JOIN known USING (portfolio_id, series_type, series_id, nav_date)
), listed AS (
    SELECT *, list(filled ORDER BY nav_date) FILTER (filled IS NOT NULL) OVER (PARTITION BY id) AS v
    FROM interpolated_series(grid)
)
SELECT portfolio_id, series_type, series_id, nav_date,
    if(series_type = 'portfolio', filled, filled / v[1]) AS series_value,
    coalesce(v[-1] / v[-2] - 1, 0) AS latest_return
FROM listed
