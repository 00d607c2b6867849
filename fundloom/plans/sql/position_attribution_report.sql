-- The correlations of each fund's net exposure.
WITH daily AS (
    SELECT fund_id, nav_date, round(net_weight, 12) AS net, day_return,
        coalesce(nav_acc / lag(nav_acc) OVER (PARTITION BY fund_id ORDER BY nav_date) - 1, 0) AS r
    FROM capital_exposure
    JOIN nav_points USING (fund_id, nav_date)
    LEFT JOIN index_daily ON index_id = 'LARGE' AND trade_date = nav_date
)
SELECT fund_id, count(*) AS days, min(nav_date) AS first_date, max(nav_date) AS last_date,
    round(nullif(corr(net, r), 'nan'), 3) AS corr_fund,
    round(nullif(corr(net, day_return), 'nan'), 3) AS corr_market
FROM daily
GROUP BY fund_id
