-- The last trading day of every week.
SELECT max(trade_date) AS trade_date FROM trading_days GROUP BY date_trunc('week', trade_date)
