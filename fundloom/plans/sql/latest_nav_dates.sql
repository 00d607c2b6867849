-- The greatest date of each code in the NAV table.
SELECT fund_id, max(nav_date) AS latest_nav_date FROM fund_navs GROUP BY fund_id
