-- Stock returns and clipped z-scores for the periods (start_date, end_date) in the argument.
WITH raw AS (
    SELECT start_date, end_date, b.close_price / a.close_price - 1 AS stock_return,
        f.* EXCLUDE (trade_date)
    FROM argument
    JOIN stock_factors f ON f.trade_date = start_date
    JOIN security_daily a ON a.sec_id = f.sec_id AND a.trade_date = start_date
    JOIN security_daily b ON b.sec_id = f.sec_id AND b.trade_date = end_date
    WHERE b.close_price > 0 AND b.close_price != a.close_price
), scores AS (
    SELECT start_date, end_date, sec_id, stock_return, factor,
        if(min(x) OVER w = max(x) OVER w, NULL,
            least(3, greatest(-3, (x - avg(x) OVER w) / stddev_samp(x) OVER w))) AS z
    FROM raw UNPIVOT (x FOR factor IN (momentum, size, pe, turnover, volatility))
    WINDOW w AS (PARTITION BY start_date, end_date, factor)
)
SELECT * FROM scores PIVOT (max(z)
    FOR factor IN ('momentum', 'size', 'pe', 'turnover', 'volatility'))
