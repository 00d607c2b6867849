-- The first report of each NAV that the table lacks.
SELECT fund_id, nav_date, nav, nav_acc, 0 AS source_mark
FROM nav_feed
ANTI JOIN fund_navs USING (fund_id, nav_date)
WHERE nav_date > DATE '1900-01-01'
QUALIFY row_number() OVER (
    PARTITION BY fund_id, nav_date
    ORDER BY trade_date, received_at, nav NULLS LAST, nav_acc NULLS LAST
) = 1
