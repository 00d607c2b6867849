-- The return on each day's three largest industry exposures.
SELECT fund_id, nav_date, list(industry ORDER BY place) AS top_industries,
    sum(net_exposure * coalesce(day_return, 0)) AS contribution
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY fund_id, nav_date ORDER BY round(abs(net_exposure), 10) DESC,
        industry) AS place
    FROM industry_exposure
)
LEFT JOIN index_daily ON index_id = industry AND trade_date = nav_date
WHERE place <= 3
GROUP BY ALL
