-- The NAV table after the repair of unit breaks.
SELECT * FROM repaired_navs(fund_navs)
