-- Each member's NAVs in its scheme's period, once the feed and the workbooks are loaded.
WITH history AS (
    SELECT * FROM (SELECT * FROM fund_navs UNION ALL SELECT * FROM feed_promotion)
    ANTI JOIN workbook_nav_import USING (fund_id, nav_date)
    UNION ALL
    SELECT * EXCLUDE (replaced) FROM workbook_nav_import
), dated AS (
    SELECT *, max(nav_date) OVER (PARTITION BY fund_id) AS latest_nav_date FROM history
)
SELECT scheme_id, dated.*
FROM (SELECT scheme_id, start_date, end_date, unnest(members).fund_id AS member FROM schemes)
JOIN dated ON fund_id = member
WHERE nav_date BETWEEN coalesce(start_date, nav_date) AND coalesce(end_date, nav_date)
