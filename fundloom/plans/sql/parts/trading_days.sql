-- The trading calendar, numbered.
SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
FROM (SELECT DISTINCT trade_date FROM index_daily)
