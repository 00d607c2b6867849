-- Every fund period compared with every stock of that period.
WITH latest AS (
    SELECT fund_id, lag(nav_date) OVER w AS start_date, nav_date AS end_date,
        nav / lag(nav) OVER w - 1 AS fund_return
    FROM fund_navs
    WHERE nav > 0 AND nav_date IN (SELECT trade_date FROM stock_factors)
    WINDOW w AS (PARTITION BY fund_id ORDER BY nav_date)
    QUALIFY row_number() OVER (PARTITION BY fund_id ORDER BY nav_date DESC) <= 12
), periods AS (
    SELECT DISTINCT start_date, end_date, b.close_price / a.close_price - 1 AS index_return
    FROM latest
    JOIN index_daily a ON a.index_id = 'MID' AND a.trade_date = start_date AND a.close_price > 0
    JOIN index_daily b ON b.index_id = 'MID' AND b.trade_date = end_date AND b.close_price > 0
), stocks AS (
    SELECT *, stock_return - index_return AS net,
        0.01 * stddev_samp(stock_return - index_return)
            OVER (PARTITION BY start_date, end_date) AS band
    FROM standardised_sections(periods)
    JOIN periods USING (start_date, end_date)
)
SELECT f.*, count(sec_id) AS matches, avg(momentum) AS momentum, avg(size) AS size, avg(pe) AS pe,
    avg(turnover) AS turnover, avg(volatility) AS volatility
FROM latest f
SEMI JOIN periods USING (start_date, end_date)
LEFT JOIN stocks s
    ON s.start_date = f.start_date AND s.end_date = f.end_date AND abs(net - fund_return) < band
GROUP BY ALL
