-- Each master fund after the nightly run.
WITH master AS (
    SELECT fund_id, false AS is_new FROM funds
    UNION ALL
    SELECT fund_id, true FROM fund_registration
), counting AS (
    SELECT * FROM nav_feed WHERE trade_date <= DATE '2024-12-31' AND nav_date > DATE '1900-01-01'
), afterwards AS (
    SELECT fund_id, nav_date FROM counting UNION SELECT fund_id, nav_date FROM fund_navs
)
SELECT fund_id, is_new,
    count(nav_date) - (SELECT count(*) FROM fund_navs n WHERE n.fund_id = m.fund_id) AS navs_added,
    count(nav_date) AS navs_total, max(nav_date) AS latest_nav_date,
    (SELECT max(trade_date) FROM counting c WHERE c.fund_id = m.fund_id) AS latest_trade_date
FROM master m
LEFT JOIN afterwards USING (fund_id)
GROUP BY fund_id, is_new
