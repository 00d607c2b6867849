-- The NAV rows in the argument, rescaled once for every later unit break.
WITH found AS (
    SELECT fund_id, nav_date
    FROM argument
    WHERE nav_acc > 0
    QUALIFY lead(nav_acc) OVER (PARTITION BY fund_id ORDER BY nav_date) < nav_acc / 2
), counted AS (
    SELECT *, (SELECT count(*) FROM found b
        WHERE b.fund_id = n.fund_id AND b.nav_date >= n.nav_date)::INTEGER AS breaks
    FROM argument n
)
SELECT * REPLACE (nav / 100 ** breaks AS nav, nav_acc / 100 ** breaks AS nav_acc) FROM counted
