-- The five factors from lists of each stock's last 21 bars.
WITH windows AS (
    SELECT *, list(if(close_price > 0, close_price, NULL)) OVER w AS c, list(turnover) OVER w AS t
    FROM security_daily
    WHERE kind = 'stock'
    WINDOW w AS (PARTITION BY sec_id ORDER BY trade_date ROWS 20 PRECEDING)
)
SELECT sec_id, trade_date, c[21] / c[2] AS momentum, log10(float_cap) AS size, pe_ttm AS pe,
    list_avg(t[2:]) AS turnover,
    list_stddev_samp([c[i + 1] / c[i] FOR i IN range(1, 21)]) AS volatility
FROM windows
WHERE list_count(c) = 21 AND list_count(t[2:]) = 20 AND float_cap > 0 AND pe_ttm IS NOT NULL
