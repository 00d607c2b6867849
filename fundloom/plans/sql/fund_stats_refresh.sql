-- The stored statistics of every registered fund.
SELECT * FROM stored_statistics(fund_navs)
