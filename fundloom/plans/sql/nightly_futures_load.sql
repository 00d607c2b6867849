-- The offered bars inside each contract's due range.
SELECT sec_id, trade_date, read_number(f['close']) AS close_price,
    read_number(f['settle']) AS settle_price, read_number(f['volume']) AS volume,
    read_number(f['oi']) AS open_interest
FROM newest_bars b
JOIN securities s ON sec_id = subject AND s.kind = 'future'
WHERE b.kind = 'contract_bars' AND trade_date <= DATE '2024-12-31'
    AND coalesce(end_date <= DATE '1900-01-01' OR trade_date <= end_date, true)
    AND trade_date >= coalesce(
        (SELECT max(d.trade_date) + 1 FROM security_daily d WHERE d.sec_id = s.sec_id),
        list_date, trade_date)
