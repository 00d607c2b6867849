-- The offered bars between each stock's listing and its first stored day.
SELECT sec_id, trade_date, read_number(f['close']) AS close_price,
    read_number(f['volume']) AS volume, read_number(f['turnover']) AS turnover,
    read_number(f['pe_ttm']) AS pe_ttm, read_number(f['float_cap']) AS float_cap
FROM securities s
JOIN (SELECT sec_id, min(trade_date) - 1 AS eve FROM security_daily GROUP BY ALL) USING (sec_id)
JOIN newest_bars b ON subject = sec_id AND b.kind = 'stock_bars'
WHERE s.kind = 'stock' AND list_date < eve AND trade_date BETWEEN list_date AND eve
