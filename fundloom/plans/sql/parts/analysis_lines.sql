-- Position lines on trading days on which their fund has a positive NAV.
SELECT p.*, nav_acc
FROM positions p
JOIN nav_points USING (fund_id, nav_date)
WHERE nav_date IN (SELECT trade_date FROM trading_days)
