-- The NAV rows that returns can be taken between.
SELECT * FROM fund_navs WHERE nav_acc > 0
