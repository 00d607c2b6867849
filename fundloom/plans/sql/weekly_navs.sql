-- The last row of each fund's weeks.
SELECT fund_id, date_trunc('week', nav_date)::DATE + 4 AS week_date, nav_date AS last_date, nav,
    nav_acc, source_mark, max(nav_acc) OVER w AS max_nav_acc
FROM fund_navs
WINDOW w AS (PARTITION BY fund_id, date_trunc('week', nav_date))
QUALIFY nav_date = max(nav_date) OVER w
