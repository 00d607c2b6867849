-- Every NAV date snapped to the calendar and moved along it.
SELECT fund_id, nav_date, b.trade_date AS on_or_before, a.trade_date AS on_or_after,
    (SELECT trade_date FROM trading_days t WHERE t.day_no = b.day_no + 1) AS next_day,
    (SELECT trade_date FROM trading_days t WHERE t.day_no = b.day_no - 19) AS warmup_start
FROM fund_navs
ASOF LEFT JOIN trading_days b ON nav_date >= b.trade_date
ASOF LEFT JOIN trading_days a ON nav_date <= a.trade_date
