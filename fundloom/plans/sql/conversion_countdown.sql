-- The trading days until each structured fund's next conversion.
SELECT sec_id, trade_date, next_conversion_date, close_price,
    (SELECT count(*) FROM trading_days t
        WHERE t.trade_date > d.trade_date AND t.trade_date <= next_conversion_date
    ) AS days_to_conversion
FROM security_daily d
WHERE kind = 'structured' AND next_conversion_date IS NOT NULL AND close_price IS NOT NULL
