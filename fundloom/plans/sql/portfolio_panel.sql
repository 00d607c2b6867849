-- Each portfolio with its tranches, while held, and the benchmark.
WITH offered AS (
    SELECT DISTINCT portfolio_id, 'portfolio' AS series_type, portfolio_id AS series_id, nav_date,
        nav_acc AS level
    FROM (SELECT DISTINCT portfolio_id FROM snapshot_rows)
    JOIN nav_points ON fund_id = portfolio_id
    UNION ALL
    SELECT portfolio_id, 'tranche', tranche_id, own_date, tranche_nav
    FROM (SELECT DISTINCT portfolio_id, tranche_id FROM snapshot_rows)
    JOIN weekly_postings USING (tranche_id)
), dates AS (
    SELECT DISTINCT portfolio_id, nav_date
    FROM offered
    WINDOW w AS (PARTITION BY portfolio_id)
    QUALIFY nav_date BETWEEN min(nav_date) FILTER (series_type = 'portfolio') OVER w
        AND max(nav_date) FILTER (series_type = 'portfolio') OVER w
), known AS (
    SELECT * FROM offered
    UNION ALL
    SELECT portfolio_id, 'benchmark', index_id, nav_date, close_price
    FROM dates
    JOIN index_daily ON trade_date = nav_date AND index_id = 'LARGE' AND close_price > 0
), grid AS (
    SELECT *, [portfolio_id, series_type, series_id] AS id, nav_date AS grid_date
    FROM (SELECT DISTINCT portfolio_id, series_type, series_id FROM known)
    JOIN dates USING (portfolio_id)
    LEFT JOIN known USING (portfolio_id, series_type, series_id, nav_date)
), kept AS (
    SELECT *, arg_min(filled, nav_date) OVER (PARTITION BY id) AS opening
    FROM interpolated_series(grid)
    WHERE nav_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01'
)
SELECT portfolio_id, series_type, series_id, nav_date, CASE
    WHEN series_type = 'benchmark' THEN filled / opening
    WHEN series_type = 'portfolio' OR EXISTS (
        SELECT 1 FROM holding_spells s
        WHERE s.portfolio_id = k.portfolio_id AND tranche_id = series_id
            AND nav_date >= start_date AND nav_date < end_date
    ) THEN filled END AS series_value
FROM kept k
WHERE opening IS NOT NULL
